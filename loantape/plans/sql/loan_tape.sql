-- The current tape from the curated records (DuckDB dialect): repeats once,
-- the latest version per deal, period and non-null asset; null-asset rows kept.
SELECT * FROM curated
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY deal_id, reporting_period, asset_id
  ORDER BY received_at DESC, filing_id DESC, record_no DESC) = 1
UNION ALL
SELECT DISTINCT * FROM curated WHERE asset_id IS NULL
