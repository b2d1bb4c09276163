-- filing_document_urls: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT filing_id, 'https://www.sec.gov/Archives/edgar/data/' || regexp_replace(cik, '^0+', '') || '/'
  || replace(accession_number, '-', '') || '/' || file_name AS url FROM filings
