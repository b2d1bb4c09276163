-- overview_quality: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, records, unique_assets, missing_asset_ids, missing_balances, negative_balances,
  CAST((beg - ending) - (prin + co + adj) AS DOUBLE) AS rollforward_difference
FROM (SELECT deal_id, reporting_period, COUNT(*) AS records, COUNT(DISTINCT asset_id) AS unique_assets, COUNT(*) FILTER (WHERE asset_id IS NULL) AS missing_asset_ids,
  COUNT(*) FILTER (WHERE current_balance IS NULL) AS missing_balances, COUNT(*) FILTER (WHERE current_balance < 0) AS negative_balances, SUM(beginning_loan_balance) AS beg, SUM(current_balance) AS ending, SUM(principal_collected) AS prin,
  SUM(charged_off_principal) AS co, SUM(other_principal_adjustment) AS adj FROM tape GROUP BY ALL) g
