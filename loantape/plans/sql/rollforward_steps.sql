-- rollforward_steps: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, step_no, step, kind, CAST(amount AS DECIMAL(38,2)) AS amount FROM (SELECT deal_id, reporting_period, records, unique_assets, missing_asset_ids, missing_balances, negative_balances,
  populated_beginning_balance, populated_first_payment_date, populated_credit_score, populated_pti, populated_interest_rate,
  beg AS beginning_balance, ending AS ending_balance, prin AS principal_collected, co AS charged_off_principal, adj AS other_adjustments,
  (beg - ending) - (prin + co + adj) AS difference
FROM (SELECT deal_id, reporting_period, COUNT(*) AS records, COUNT(DISTINCT asset_id) AS unique_assets, COUNT(*) FILTER (WHERE asset_id IS NULL) AS missing_asset_ids,
  COUNT(*) FILTER (WHERE current_balance IS NULL) AS missing_balances, COUNT(*) FILTER (WHERE current_balance < 0) AS negative_balances, COUNT(beginning_loan_balance) AS populated_beginning_balance,
  COUNT(original_first_payment_date) AS populated_first_payment_date, COUNT(obligor_credit_score) AS populated_credit_score,
  COUNT(payment_to_income) AS populated_pti, COUNT(original_interest_rate_pct) AS populated_interest_rate, SUM(beginning_loan_balance) AS beg, SUM(current_balance) AS ending, SUM(principal_collected) AS prin,
  SUM(charged_off_principal) AS co, SUM(other_principal_adjustment) AS adj
  FROM tape GROUP BY ALL) g) s,
  LATERAL (VALUES (1, 'Beginning Balance', 'absolute', beginning_balance), (2, 'Principal Collected', 'relative', -principal_collected),
    (3, 'Charge-Offs', 'relative', -charged_off_principal), (4, 'Other Adjustments', 'relative', -other_adjustments),
    (5, 'Ending Balance', 'total', ending_balance)) v(step_no, step, kind, amount)
