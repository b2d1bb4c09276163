-- reconciliation_probe: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, COUNT(*) AS records,
  COUNT(beginning_loan_balance) AS populated_beginning_loan_balance, SUM(beginning_loan_balance) AS sum_beginning_loan_balance,
  COUNT(current_balance) AS populated_current_balance, SUM(current_balance) AS sum_current_balance,
  COUNT(principal_collected) AS populated_principal_collected, SUM(principal_collected) AS sum_principal_collected,
  COUNT(charged_off_principal) AS populated_charged_off_principal, SUM(charged_off_principal) AS sum_charged_off_principal,
  COUNT(other_principal_adjustment) AS populated_other_principal_adjustment, SUM(other_principal_adjustment) AS sum_other_principal_adjustment,
  SUM(original_loan_amount) AS sum_original_loan_amount,
  (SUM(beginning_loan_balance) - SUM(current_balance)) - (SUM(principal_collected) + SUM(charged_off_principal) + SUM(other_principal_adjustment)) AS difference,
  CASE WHEN abs((SUM(beginning_loan_balance) - SUM(current_balance)) - (SUM(principal_collected) + SUM(charged_off_principal) + SUM(other_principal_adjustment))) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM tape GROUP BY ALL
