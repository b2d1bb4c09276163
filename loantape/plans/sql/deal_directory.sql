-- deal_directory: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, deal_name, asset_class, issuer_cik, sponsor.name AS sponsor_name, sponsor.cik AS sponsor_cik,
  depositor.name AS depositor_name, depositor.cik AS depositor_cik, closing_date,
  list_filter(documents, lambda d: d.type = 'EX-102')[1].filename AS asset_data_filename,
  CAST(COALESCE(len(documents), 0) AS INTEGER) AS document_count
FROM deals
