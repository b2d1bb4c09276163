-- staging_column_check: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT DISTINCT m.source_field,
  CASE WHEN c.column_name IS NOT NULL THEN 'FOUND' ELSE 'NOT FOUND' END AS status
FROM field_mapping m LEFT JOIN (SELECT column_name FROM (DESCRIBE loan_records)) c ON c.column_name = m.source_field
