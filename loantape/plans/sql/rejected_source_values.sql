-- Staged texts that have no value of the type their field is mapped to (DuckDB dialect).
, records AS (SELECT DISTINCT ON (filing_id, record_no) * FROM loan_records),
texts AS (
  UNPIVOT (SELECT * EXCLUDE (received_at) FROM records)
  ON * EXCLUDE (filing_id, record_no, deal_id, reporting_period)
  INTO NAME source_field VALUE raw_value
),
typed AS (
  SELECT t.*, m.curated_name, m.data_type,
    CASE m.data_type
      WHEN 'integer' THEN TRY_CAST(ROUND(TRY_CAST(raw_value AS DECIMAL(38,18)), 0) AS INTEGER) IS NULL
      WHEN 'boolean' THEN lower(raw_value) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
      WHEN 'date' THEN CASE
        WHEN source_field = 'originalFirstPaymentDate'
          THEN NOT regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{4}') OR try_strptime(raw_value, '%m/%Y') IS NULL
        ELSE NOT regexp_full_match(raw_value, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') OR try_strptime(raw_value, '%m-%d-%Y') IS NULL END
      WHEN 'decimal' THEN CASE
        WHEN source_field LIKE '%Percentage' THEN TRY_CAST(raw_value AS DECIMAL(10,6)) IS NULL
        ELSE TRY_CAST(raw_value AS DECIMAL(18,2)) IS NULL END
      ELSE FALSE END AS rejected
  FROM texts t JOIN field_mapping m USING (source_field)
)
SELECT deal_id, CAST(reporting_period AS DATE) AS reporting_period, source_field, raw_value, curated_name, data_type,
  count(*) AS records
FROM typed WHERE rejected
GROUP BY ALL
