-- delinquency_distribution: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, delinquency_bucket, loan_count, CAST(current_balance AS DOUBLE) AS current_balance,
  100.0 * CAST(current_balance AS DOUBLE) / NULLIF(CAST(SUM(current_balance) OVER (PARTITION BY deal_id, reporting_period) AS DOUBLE), 0) AS balance_share_pct
FROM (SELECT deal_id, reporting_period, CASE WHEN current_delinquency_days IS NULL OR current_delinquency_days < 0 THEN 'Unknown'
    WHEN current_delinquency_days = 0 THEN 'Current / 0 days' WHEN current_delinquency_days < 30 THEN '1-29 Days'
    WHEN current_delinquency_days < 60 THEN '30-59 Days' WHEN current_delinquency_days < 90 THEN '60-89 Days'
    ELSE '90+ Days' END AS delinquency_bucket, COUNT(*) AS loan_count, SUM(current_balance) AS current_balance
  FROM tape GROUP BY ALL) g
