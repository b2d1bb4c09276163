-- Loans that break off between consecutive month ends of a deal (DuckDB dialect).
, months AS (SELECT DISTINCT deal_id, reporting_period FROM tape),
pairs AS (
  SELECT m.deal_id, m.reporting_period AS t, p.reporting_period AS s
  FROM months m JOIN months p ON p.deal_id = m.deal_id AND p.reporting_period = last_day(CAST(m.reporting_period - INTERVAL 1 MONTH AS DATE))
),
loans AS (SELECT * FROM tape WHERE asset_id IS NOT NULL),
now AS (
  SELECT l.*, t, s FROM loans l JOIN pairs ON pairs.deal_id = l.deal_id AND l.reporting_period = t
),
matched AS (
  SELECT n.deal_id, n.t, n.asset_id, b.current_balance AS previous_balance, n.beginning_loan_balance AS beginning_balance, b.filing_id IS NOT NULL AS carried,
    n.original_loan_amount <> b.original_loan_amount OR n.original_loan_term <> b.original_loan_term
      OR n.original_interest_rate_pct <> b.original_interest_rate_pct AS changed,
    EXISTS (SELECT 1 FROM loans e WHERE e.deal_id = n.deal_id AND e.asset_id = n.asset_id AND e.reporting_period < n.s) AS known
  FROM now n LEFT JOIN loans b ON b.deal_id = n.deal_id AND b.asset_id = n.asset_id AND b.reporting_period = n.s
)
SELECT deal_id, t AS reporting_period, asset_id, 'balance_break' AS exception, previous_balance, beginning_balance
FROM matched WHERE previous_balance <> beginning_balance
UNION ALL SELECT deal_id, t, asset_id, 'terms_changed', previous_balance, beginning_balance FROM matched WHERE changed
UNION ALL SELECT deal_id, t, asset_id, 'returned', NULL, beginning_balance FROM matched WHERE NOT carried AND known
UNION ALL
SELECT b.deal_id, p.t, b.asset_id, 'vanished', b.current_balance, NULL
FROM loans b JOIN pairs p ON p.deal_id = b.deal_id AND p.s = b.reporting_period
WHERE b.current_balance > 0
  AND NOT EXISTS (SELECT 1 FROM loans n WHERE n.deal_id = b.deal_id AND n.asset_id = b.asset_id AND n.reporting_period = p.t)
