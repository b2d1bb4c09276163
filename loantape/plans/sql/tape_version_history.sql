-- Every version of every curated record with its period of validity (DuckDB dialect).
, records AS (SELECT DISTINCT * FROM curated)
SELECT *,
  row_number() OVER versions AS version_no,
  lead(received_at) OVER versions AS valid_to
FROM records
WINDOW versions AS (
  PARTITION BY deal_id, reporting_period, asset_id,
    CASE WHEN asset_id IS NULL THEN filing_id END, CASE WHEN asset_id IS NULL THEN record_no END
  ORDER BY received_at, filing_id, record_no)
