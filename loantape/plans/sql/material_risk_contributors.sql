-- material_risk_contributors: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, credit_score_band || ' | ' || pti_band AS cohort_label, credit_score_band, pti_band,
  loan_count, cohort_balance, balance_30_plus, delinquency_30_plus_pct, delinquency_60_plus_pct, delinquency_90_plus_pct
FROM (SELECT *, row_number() OVER (PARTITION BY deal_id, reporting_period
    ORDER BY balance_30_plus DESC NULLS LAST, delinquency_30_plus_pct DESC NULLS LAST, credit_score_band, pti_band) AS rn
  FROM (SELECT deal_id, reporting_period, credit_score_band, pti_band, loan_count, CAST(bal AS DOUBLE) AS cohort_balance,
  CAST(pti_sum AS DOUBLE) / NULLIF(CAST(pti_n AS DOUBLE), 0) AS average_pti_pct, CAST(b30 AS DOUBLE) AS balance_30_plus,
  100.0 * CAST(bal AS DOUBLE) / NULLIF(CAST(SUM(bal) OVER (PARTITION BY deal_id, reporting_period) AS DOUBLE), 0) AS balance_share_pct,
  100.0 * CAST(b30 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_30_plus_pct, 100.0 * CAST(b60 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_60_plus_pct, 100.0 * CAST(b90 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_90_plus_pct
FROM (SELECT deal_id, reporting_period, credit_score_band, CASE WHEN pti_pct IS NULL THEN 'Unknown' WHEN pti_pct < 10 THEN '<10%'
    WHEN pti_pct < 15 THEN '10-14.99%' WHEN pti_pct < 20 THEN '15-19.99%' WHEN pti_pct < 25 THEN '20-24.99%'
    WHEN pti_pct < 30 THEN '25-29.99%' ELSE '30%+' END AS pti_band, COUNT(*) AS loan_count, SUM(current_balance) AS bal,
  SUM(pti_pct) AS pti_sum, COUNT(pti_pct) AS pti_n, COALESCE(SUM(CASE WHEN current_delinquency_days >= 30 THEN current_balance END), 0) AS b30, COALESCE(SUM(CASE WHEN current_delinquency_days >= 60 THEN current_balance END), 0) AS b60, COALESCE(SUM(CASE WHEN current_delinquency_days >= 90 THEN current_balance END), 0) AS b90
  FROM (SELECT *, CASE WHEN obligor_credit_score IS NULL THEN 'Unknown'
    WHEN obligor_credit_score < 500 THEN '<500' WHEN obligor_credit_score < 550 THEN '500-549'
    WHEN obligor_credit_score < 600 THEN '550-599' WHEN obligor_credit_score < 650 THEN '600-649'
    WHEN obligor_credit_score < 700 THEN '650-699' ELSE '700+' END AS credit_score_band, CAST(CASE WHEN payment_to_income <= 1 THEN payment_to_income * 100 ELSE payment_to_income END AS DECIMAL(12,6)) AS pti_pct FROM tape) t GROUP BY ALL) g) c WHERE loan_count >= 100 AND balance_30_plus > 0) r
WHERE rn <= 10
