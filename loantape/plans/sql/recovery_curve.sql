-- Recovered share of charged-off principal by months since the charge-off (DuckDB dialect).
, loans AS (
  SELECT deal_id, asset_id, min(reporting_period) AS charged, sum(charged_off_principal) AS loss
  FROM tape WHERE asset_id IS NOT NULL AND charged_off_principal > 0 GROUP BY ALL
),
aged AS (
  SELECT l.*, date_diff('month', charged, (SELECT max(reporting_period) FROM tape t WHERE t.deal_id = l.deal_id)) AS age FROM loans l
),
matched AS (
  SELECT r.recovered_amount, r.reporting_period, r.deal_id, coalesce(
    (SELECT asset_id FROM loans l WHERE l.deal_id = r.deal_id AND l.asset_id = r.asset_number),
    (SELECT CASE WHEN count(*) = 1 THEN min(asset_id) END FROM loans l
      WHERE l.deal_id = r.deal_id AND ltrim(l.asset_id, '0') = ltrim(r.asset_number, '0'))) AS asset_id
  FROM recoveries r
),
months AS (SELECT deal_id, unnest(range(max(age) + 1)) AS m FROM aged GROUP BY deal_id),
repaid AS (
  SELECT a.deal_id, a.asset_id, a.age, greatest(date_diff('month', a.charged, r.reporting_period), 0) AS m, r.recovered_amount
  FROM matched r JOIN aged a USING (deal_id, asset_id)
),
sums AS (
  SELECT deal_id, CAST(m AS INTEGER) AS months_since_charge_off,
    (SELECT count(*) FROM aged a WHERE a.deal_id = o.deal_id AND a.age >= o.m) AS loans,
    (SELECT sum(loss) FROM aged a WHERE a.deal_id = o.deal_id AND a.age >= o.m) AS charged_off,
    coalesce((SELECT sum(recovered_amount) FROM repaid r WHERE r.deal_id = o.deal_id AND r.age >= o.m AND r.m <= o.m), 0) AS recovered
  FROM months o
)
SELECT *, 100.0 * CAST(recovered AS DOUBLE) / CAST(charged_off AS DOUBLE) AS recovery_pct FROM sums
