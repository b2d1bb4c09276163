-- credit_score_exposure: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, credit_score_band, loan_count, CAST(current_balance AS DOUBLE) AS current_balance,
  100.0 * CAST(current_balance AS DOUBLE) / NULLIF(CAST(SUM(current_balance) OVER (PARTITION BY deal_id, reporting_period) AS DOUBLE), 0) AS balance_share_pct
FROM (SELECT deal_id, reporting_period, CASE WHEN obligor_credit_score IS NULL THEN 'Unknown'
    WHEN obligor_credit_score < 500 THEN '<500' WHEN obligor_credit_score < 550 THEN '500-549'
    WHEN obligor_credit_score < 600 THEN '550-599' WHEN obligor_credit_score < 650 THEN '600-649'
    WHEN obligor_credit_score < 700 THEN '650-699' ELSE '700+' END AS credit_score_band, COUNT(*) AS loan_count, SUM(current_balance) AS current_balance
  FROM tape GROUP BY ALL) g
