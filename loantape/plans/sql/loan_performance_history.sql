-- Every loan's payment history, worst delinquency, charge-offs and outcome (DuckDB dialect).
, periods AS (SELECT DISTINCT deal_id, reporting_period FROM tape),
loans AS (
  SELECT deal_id, asset_id, min(reporting_period) AS first_period, max(reporting_period) AS last_period,
    count(*) AS periods_reported, max(current_delinquency_days) AS worst_days,
    min(reporting_period) FILTER (current_delinquency_days >= 60) AS first_60_plus,
    CAST(coalesce(sum(charged_off_principal), 0) AS DECIMAL(28,2)) AS charged_off
  FROM tape WHERE asset_id IS NOT NULL GROUP BY ALL
),
histories AS (
  SELECT l.deal_id, l.asset_id, string_agg(CASE
      WHEN t.filing_id IS NULL THEN '-' WHEN current_delinquency_days IS NULL OR current_delinquency_days < 0 THEN 'U'
      WHEN current_delinquency_days = 0 THEN 'C' WHEN current_delinquency_days < 30 THEN '1'
      WHEN current_delinquency_days < 60 THEN '3' WHEN current_delinquency_days < 90 THEN '6' ELSE '9' END,
    '' ORDER BY p.reporting_period) AS payment_history
  FROM loans l JOIN periods p ON p.deal_id = l.deal_id AND p.reporting_period BETWEEN first_period AND last_period
  LEFT JOIN tape t ON t.deal_id = l.deal_id AND t.asset_id = l.asset_id AND t.reporting_period = p.reporting_period
  GROUP BY ALL
)
SELECT l.deal_id, l.asset_id, first_period, last_period, periods_reported, payment_history, worst_days, first_60_plus, charged_off,
  CASE WHEN charged_off > 0 THEN 'Charged Off' WHEN t.current_balance = 0 THEN 'Paid Off'
    WHEN last_period = (SELECT max(reporting_period) FROM periods p WHERE p.deal_id = l.deal_id) THEN 'Active'
    ELSE 'Unexplained' END AS outcome
FROM loans l JOIN histories USING (deal_id, asset_id)
JOIN tape t ON t.deal_id = l.deal_id AND t.asset_id = l.asset_id AND t.reporting_period = l.last_period
