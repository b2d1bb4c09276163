-- Asset-data filings per deal and calendar month: arrived, amended, loaded (DuckDB dialect).
, documents AS (SELECT *, last_day(reporting_period) AS month FROM filings WHERE document_type = 'EX-102'),
loaded AS (SELECT filing_id, count(DISTINCT record_no) AS records FROM loan_records GROUP BY ALL),
chunks AS (SELECT DISTINCT filing_id FROM filing_chunks),
months AS (
  SELECT deal_id, last_day(CAST(unnest(generate_series(
    date_trunc('month', min(month)), date_trunc('month', (SELECT max(month) FROM documents)), INTERVAL 1 MONTH)) AS DATE)) AS month
  FROM documents GROUP BY deal_id
)
SELECT m.deal_id, m.month AS reporting_period, count(d.filing_id) AS documents,
  count(*) FILTER (d.form = 'ABS-EE/A') AS amendments,
  CAST(date_diff('day', m.month, CAST(min(d.filed_at) AS DATE)) AS INTEGER) AS days_to_file,
  count(l.filing_id) AS loaded,
  count(c.filing_id) FILTER (l.filing_id IS NULL) AS waiting,
  CAST(coalesce(sum(l.records), 0) AS BIGINT) AS loaded_records,
  CASE WHEN count(d.filing_id) = 0 THEN 'MISSING'
    WHEN count(c.filing_id) FILTER (l.filing_id IS NULL) > 0 THEN 'WAITING'
    WHEN count(l.filing_id) < count(d.filing_id) THEN 'EMPTY' ELSE 'LOADED' END AS status
FROM months m LEFT JOIN documents d ON d.deal_id = m.deal_id AND d.month = m.month
LEFT JOIN loaded l ON l.filing_id = d.filing_id LEFT JOIN chunks c ON c.filing_id = d.filing_id
GROUP BY m.deal_id, m.month
