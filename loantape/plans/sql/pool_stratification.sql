-- Loans and balance by original term, model year and whole percent of interest (DuckDB dialect).
, strata AS (
  SELECT deal_id, reporting_period, current_balance, 'original_term' AS dimension, original_loan_term AS stratum FROM tape
  UNION ALL SELECT deal_id, reporting_period, current_balance, 'model_year', vehicle_model_year FROM tape
  UNION ALL SELECT deal_id, reporting_period, current_balance, 'apr_band', CAST(floor(100 * original_interest_rate_pct) AS INTEGER) FROM tape
),
pools AS (SELECT deal_id, reporting_period, count(*) AS loans, sum(current_balance) AS balance FROM tape GROUP BY ALL)
SELECT s.deal_id, s.reporting_period, dimension, stratum, count(*) AS loan_count, sum(current_balance) AS current_balance,
  100.0 * count(*) / any_value(loans) AS loan_share_pct,
  100.0 * CAST(sum(current_balance) AS DOUBLE) / nullif(CAST(any_value(balance) AS DOUBLE), 0) AS balance_share_pct
FROM strata s JOIN pools USING (deal_id, reporting_period)
GROUP BY ALL
