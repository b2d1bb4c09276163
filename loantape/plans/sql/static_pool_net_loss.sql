-- Net loss to date per deal, first-payment quarter and period (DuckDB dialect).
, loans AS (
  SELECT deal_id, asset_id, min(reporting_period) AS first_period,
    arg_min(original_first_payment_date, reporting_period) FILTER (original_first_payment_date IS NOT NULL) AS first_payment,
    arg_min(original_loan_amount, reporting_period) FILTER (original_loan_amount IS NOT NULL) AS amount
  FROM tape WHERE asset_id IS NOT NULL GROUP BY ALL
),
dated AS (SELECT *, year(first_payment) || ' Q' || quarter(first_payment) AS vintage FROM loans),
repaid AS (
  SELECT r.deal_id, r.reporting_period, r.recovered_amount, d.vintage
  FROM recoveries r LEFT JOIN dated d ON d.deal_id = r.deal_id AND d.asset_id = r.asset_number
),
charged AS (
  SELECT t.deal_id, t.reporting_period, t.charged_off_principal, d.vintage FROM tape t JOIN dated d USING (deal_id, asset_id)
),
starts AS (
  SELECT deal_id, vintage, min(period) AS start FROM (
    SELECT deal_id, vintage, first_period AS period FROM dated UNION ALL SELECT deal_id, vintage, reporting_period FROM repaid)
  GROUP BY ALL
),
months AS (
  SELECT s.deal_id, s.vintage, p.reporting_period,
    (SELECT CAST(sum(amount) AS DECIMAL(28,2)) FROM dated d WHERE d.deal_id = s.deal_id AND d.vintage IS NOT DISTINCT FROM s.vintage) AS original_amount,
    (SELECT coalesce(sum(charged_off_principal), 0) FROM charged c WHERE c.deal_id = s.deal_id
      AND c.vintage IS NOT DISTINCT FROM s.vintage AND c.reporting_period <= p.reporting_period) AS charged_off,
    (SELECT coalesce(sum(recovered_amount), 0) FROM repaid c WHERE c.deal_id = s.deal_id
      AND c.vintage IS NOT DISTINCT FROM s.vintage AND c.reporting_period <= p.reporting_period) AS recovered
  FROM starts s JOIN (SELECT DISTINCT deal_id, reporting_period FROM tape) p ON p.deal_id = s.deal_id AND p.reporting_period >= s.start
)
SELECT deal_id, vintage, reporting_period, original_amount,
  CAST(charged_off AS DECIMAL(28,2)) AS cumulative_charged_off, CAST(recovered AS DECIMAL(28,2)) AS cumulative_recovered,
  100.0 * CAST(charged_off - recovered AS DOUBLE) / nullif(CAST(original_amount AS DOUBLE), 0) AS net_loss_pct
FROM months
