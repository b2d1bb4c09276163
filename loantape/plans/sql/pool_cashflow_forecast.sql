-- Monthly cash flows of the loans outstanding at each deal's latest period (DuckDB dialect).
, speeds AS (
  SELECT deal_id, max(reporting_period) AS latest,
    least(greatest(coalesce(CASE WHEN sum(beginning_loan_balance) > 0
      THEN CAST(sum(charged_off_principal) AS DOUBLE) / CAST(sum(beginning_loan_balance) AS DOUBLE) END, 0), 0), 1) AS c,
    least(greatest(coalesce(CASE WHEN sum(due) > 0 THEN CAST(sum(early) AS DOUBLE) / CAST(sum(due) AS DOUBLE) END, 0), 0), 1) AS p
  FROM (SELECT *,
    CASE WHEN principal_collected IS NOT NULL AND scheduled_principal IS NOT NULL AND beginning_loan_balance IS NOT NULL
      THEN greatest(principal_collected - scheduled_principal, 0) END AS early,
    CASE WHEN principal_collected IS NOT NULL AND scheduled_principal IS NOT NULL AND beginning_loan_balance IS NOT NULL
      THEN beginning_loan_balance - scheduled_principal END AS due FROM tape)
  GROUP BY deal_id
),
loans AS (
  SELECT deal_id, CAST(current_balance AS DOUBLE) AS b, greatest(coalesce(CAST(original_interest_rate_pct AS DOUBLE), 0), 0) / 12 AS i,
    CASE WHEN remaining_term_months BETWEEN 1 AND 600 THEN remaining_term_months ELSE 1 END AS n
  FROM tape JOIN speeds USING (deal_id) WHERE reporting_period = latest AND current_balance > 0
),
months AS (SELECT *, unnest(range(1, n + 1)) AS m FROM loans),
schedule AS (
  SELECT deal_id, m, i,
    CASE WHEN i = 0 THEN b * (1 - (m - 1) / n) ELSE b * (pow(1 + i, n) - pow(1 + i, m - 1)) / (pow(1 + i, n) - 1) END AS l0,
    CASE WHEN m = n THEN 0 WHEN i = 0 THEN b * (1 - m / n) ELSE b * (pow(1 + i, n) - pow(1 + i, m)) / (pow(1 + i, n) - 1) END AS l1
  FROM months
),
sums AS (SELECT deal_id, m, sum(l0) AS l0, sum(l1) AS l1, sum(i * l0) AS interest FROM schedule GROUP BY ALL)
SELECT deal_id, CAST(m AS INTEGER) AS month, last_day(CAST(date_trunc('month', latest) + to_months(CAST(m AS INTEGER)) AS DATE)) AS payment_period,
  pow((1 - c) * (1 - p), m - 1) * l0 AS beginning_balance,
  (1 - c) * pow((1 - c) * (1 - p), m - 1) * interest AS interest,
  (1 - c) * pow((1 - c) * (1 - p), m - 1) * l0 - pow((1 - c) * (1 - p), m) * l1 AS principal,
  c * pow((1 - c) * (1 - p), m - 1) * l0 AS charged_off,
  pow((1 - c) * (1 - p), m) * l1 AS ending_balance
FROM sums JOIN speeds USING (deal_id)
