-- duplicate_record_report: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT t.deal_id, t.reporting_period, t.records, d.distinct_records, t.records - d.distinct_records AS exact_repeat_rows,
  COALESCE(v.assets_with_versions, 0) AS assets_with_versions, t.null_asset_rows
FROM (SELECT deal_id, reporting_period, COUNT(*) AS records, COUNT(*) FILTER (WHERE assetNumber IS NULL) AS null_asset_rows
      FROM loan_records GROUP BY ALL) t
JOIN (SELECT deal_id, reporting_period, COUNT(*) AS distinct_records FROM (SELECT DISTINCT * FROM loan_records) x GROUP BY ALL) d
  USING (deal_id, reporting_period)
LEFT JOIN (SELECT deal_id, reporting_period, COUNT(*) FILTER (WHERE n >= 2) AS assets_with_versions
      FROM (SELECT deal_id, reporting_period, assetNumber, COUNT(*) AS n FROM (SELECT DISTINCT * FROM loan_records) x
            WHERE assetNumber IS NOT NULL GROUP BY ALL) y GROUP BY ALL) v USING (deal_id, reporting_period)
