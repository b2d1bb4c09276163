-- raw_document_manifest: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT d.filing_id, f.file_name, CAST(octet_length(encode(doc)) AS BIGINT) AS byte_size, sha256(doc) AS sha256, chunks
FROM (SELECT filing_id, string_agg(chunk, '' ORDER BY seq) AS doc, COUNT(*) AS chunks FROM filing_chunks GROUP BY filing_id) d
LEFT JOIN filings f USING (filing_id)
