-- stream_delinquency_monitor: after the last micro-batch the KPIs equal the batch delinquency KPIs.
SELECT deal_id, reporting_period, total_loans, total_pool_balance,
  loans_30_plus, balance_30_plus, 100.0 * CAST(balance_30_plus AS DOUBLE) / NULLIF(CAST(total_pool_balance AS DOUBLE), 0) AS balance_30_plus_pct,
  loans_60_plus, balance_60_plus, 100.0 * CAST(balance_60_plus AS DOUBLE) / NULLIF(CAST(total_pool_balance AS DOUBLE), 0) AS balance_60_plus_pct,
  loans_90_plus, balance_90_plus, 100.0 * CAST(balance_90_plus AS DOUBLE) / NULLIF(CAST(total_pool_balance AS DOUBLE), 0) AS balance_90_plus_pct
FROM (SELECT deal_id, reporting_period, COUNT(*) AS total_loans, SUM(current_balance) AS total_pool_balance,
  COUNT(*) FILTER (WHERE current_delinquency_days >= 30) AS loans_30_plus, COALESCE(SUM(CASE WHEN current_delinquency_days >= 30 THEN current_balance END), 0) AS balance_30_plus, COUNT(*) FILTER (WHERE current_delinquency_days >= 60) AS loans_60_plus, COALESCE(SUM(CASE WHEN current_delinquency_days >= 60 THEN current_balance END), 0) AS balance_60_plus,
  COUNT(*) FILTER (WHERE current_delinquency_days >= 90) AS loans_90_plus, COALESCE(SUM(CASE WHEN current_delinquency_days >= 90 THEN current_balance END), 0) AS balance_90_plus
  FROM tape GROUP BY deal_id, reporting_period) k
