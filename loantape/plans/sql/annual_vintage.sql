-- annual_vintage: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, first_payment_year, loan_count, CAST(bal AS DOUBLE) AS current_balance,
  100.0 * CAST(bal AS DOUBLE) / NULLIF(CAST(SUM(bal) OVER (PARTITION BY deal_id, reporting_period) AS DOUBLE), 0) AS balance_share_pct, CAST(months_sum AS DOUBLE) / NULLIF(CAST(months_n AS DOUBLE), 0) AS avg_months_since_first_payment,
  CAST(score_x AS DOUBLE) / NULLIF(CAST(score_w AS DOUBLE), 0) AS weighted_avg_credit_score, CAST(pti_x AS DOUBLE) / NULLIF(CAST(pti_w AS DOUBLE), 0) AS weighted_avg_pti_pct,
  CAST(term_sum AS DOUBLE) / NULLIF(CAST(term_n AS DOUBLE), 0) AS avg_remaining_term_months,
  100.0 * CAST(b30 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_30_plus_pct, 100.0 * CAST(b60 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_60_plus_pct, 100.0 * CAST(b90 AS DOUBLE) / NULLIF(CAST(bal AS DOUBLE), 0) AS delinquency_90_plus_pct
FROM (SELECT deal_id, reporting_period, first_payment_year, COUNT(*) AS loan_count, SUM(current_balance) AS bal,
  SUM(months) AS months_sum, COUNT(months) AS months_n,
  SUM(current_balance * obligor_credit_score) AS score_x, SUM(CASE WHEN obligor_credit_score IS NOT NULL THEN current_balance END) AS score_w,
  SUM(current_balance * pti_pct) AS pti_x, SUM(CASE WHEN pti_pct IS NOT NULL THEN current_balance END) AS pti_w,
  SUM(remaining_term_months) AS term_sum, COUNT(remaining_term_months) AS term_n,
  COALESCE(SUM(CASE WHEN current_delinquency_days >= 30 THEN current_balance END), 0) AS b30, COALESCE(SUM(CASE WHEN current_delinquency_days >= 60 THEN current_balance END), 0) AS b60, COALESCE(SUM(CASE WHEN current_delinquency_days >= 90 THEN current_balance END), 0) AS b90, SUM(charged_off_principal) AS charged_off_principal
  FROM (SELECT *, CAST(year(original_first_payment_date) AS INTEGER) AS first_payment_year,
    CAST(quarter(original_first_payment_date) AS INTEGER) AS first_payment_quarter,
    (year(reporting_period) * 12 + month(reporting_period)) - (year(original_first_payment_date) * 12 + month(original_first_payment_date)) AS months,
    CAST(CASE WHEN payment_to_income <= 1 THEN payment_to_income * 100 ELSE payment_to_income END AS DECIMAL(12,6)) AS pti_pct
  FROM tape WHERE original_first_payment_date IS NOT NULL) v GROUP BY ALL) g
