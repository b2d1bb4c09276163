-- tape_assertions: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT deal_id, reporting_period, "check", passed, observed FROM (
  SELECT g.*, e.expected_rows, (beg - ending) - (prin + co + adj) AS difference
  FROM (SELECT deal_id, reporting_period, COUNT(*) AS records, COUNT(DISTINCT asset_id) AS unique_assets, COUNT(*) FILTER (WHERE asset_id IS NULL) AS missing_asset_ids,
  COUNT(*) FILTER (WHERE current_balance IS NULL) AS missing_balances, COUNT(*) FILTER (WHERE current_balance < 0) AS negative_balances, COUNT(*) FILTER (WHERE original_first_payment_date IS NULL) AS unparsed_dates, SUM(beginning_loan_balance) AS beg, SUM(current_balance) AS ending, SUM(principal_collected) AS prin,
  SUM(charged_off_principal) AS co, SUM(other_principal_adjustment) AS adj,
          COALESCE(SUM(CASE WHEN current_delinquency_days >= 30 THEN current_balance END), 0) AS b30, COALESCE(SUM(CASE WHEN current_delinquency_days >= 60 THEN current_balance END), 0) AS b60, COALESCE(SUM(CASE WHEN current_delinquency_days >= 90 THEN current_balance END), 0) AS b90
        FROM tape GROUP BY ALL) g
  LEFT JOIN (SELECT deal_id, CAST(reporting_period AS DATE) AS reporting_period,
          COUNT(DISTINCT assetNumber) + COUNT(DISTINCT {'f': filing_id, 'r': record_no}) FILTER (WHERE assetNumber IS NULL) AS expected_rows
        FROM loan_records GROUP BY ALL) e USING (deal_id, reporting_period)) s,
  LATERAL (VALUES
    ('row_count', COALESCE(records = expected_rows, FALSE), CAST(records AS VARCHAR)),
    ('unique_ids', COALESCE(records - unique_assets - missing_asset_ids = 0, FALSE), CAST(records - unique_assets - missing_asset_ids AS VARCHAR)),
    ('no_missing_ids', missing_asset_ids = 0, CAST(missing_asset_ids AS VARCHAR)),
    ('no_missing_balances', missing_balances = 0, CAST(missing_balances AS VARCHAR)),
    ('no_negative_balances', negative_balances = 0, CAST(negative_balances AS VARCHAR)),
    ('dates_parsed', unparsed_dates = 0, CAST(unparsed_dates AS VARCHAR)),
    ('rollforward', COALESCE(abs(difference) < 0.01, FALSE), CAST(difference AS VARCHAR)),
    ('severity_monotonic', COALESCE(b90 <= b60 AND b60 <= b30, FALSE),
       CAST(b90 AS VARCHAR) || ' <= ' || CAST(b60 AS VARCHAR) || ' <= ' || CAST(b30 AS VARCHAR))
  ) v("check", passed, observed)
