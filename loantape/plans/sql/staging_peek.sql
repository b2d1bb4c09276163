-- staging_peek: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, assetNumber, reportingPeriodActualEndBalanceAmount, currentDelinquencyStatus,
  (SELECT COUNT(*) FROM loan_records) AS total_records
FROM loan_records ORDER BY received_at, filing_id, record_no LIMIT 10
