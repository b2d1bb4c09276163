-- performance_by_score: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, credit_score_band,
  CAST(list_position(['<500', '500-549', '550-599', '600-649', '650-699', '700+', 'Unknown'], credit_score_band) AS INTEGER) AS band_order,
  loan_count, CAST(bal AS DOUBLE) AS current_balance, 100.0 * CAST(b30 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_30_plus_pct
FROM (SELECT deal_id, reporting_period, CASE WHEN obligor_credit_score IS NULL THEN 'Unknown'
    WHEN obligor_credit_score < 500 THEN '<500' WHEN obligor_credit_score < 550 THEN '500-549'
    WHEN obligor_credit_score < 600 THEN '550-599' WHEN obligor_credit_score < 650 THEN '600-649'
    WHEN obligor_credit_score < 700 THEN '650-699' ELSE '700+' END AS credit_score_band, COUNT(*) AS loan_count, SUM(current_balance) AS bal, COALESCE(SUM(CASE WHEN current_delinquency_days >= 30 THEN current_balance END), 0) AS b30
  FROM tape GROUP BY ALL) g
