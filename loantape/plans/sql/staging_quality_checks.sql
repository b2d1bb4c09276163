-- staging_quality_checks: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, COUNT(*) AS records, COUNT(DISTINCT assetNumber) AS unique_assets,
  COUNT(*) FILTER (WHERE assetNumber IS NULL OR trim(assetNumber) = '') AS missing_asset_ids,
  COUNT(*) FILTER (WHERE reportingPeriodActualEndBalanceAmount IS NULL OR trim(reportingPeriodActualEndBalanceAmount) = '') AS missing_balances
FROM loan_records GROUP BY ALL
