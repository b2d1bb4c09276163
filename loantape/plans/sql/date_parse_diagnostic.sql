-- date_parse_diagnostic: oracle query over the views loan_records, filing_chunks, filings, deals and
-- the CTEs curated and tape (see curated_loan_records.sql, loan_tape.sql).
SELECT r.deal_id, r.reporting_period, r.raw_populated, r.raw_distinct, r.raw_samples,
  COALESCE(p.parsed_populated, 0) AS parsed_populated, p.earliest_parsed, p.latest_parsed
FROM (SELECT deal_id, reporting_period, COUNT(originalFirstPaymentDate) AS raw_populated,
        COUNT(DISTINCT originalFirstPaymentDate) AS raw_distinct,
        COALESCE(list_slice(list_sort(list(DISTINCT originalFirstPaymentDate) FILTER (WHERE originalFirstPaymentDate IS NOT NULL)), 1, 20), []) AS raw_samples
      FROM loan_records GROUP BY ALL) r
LEFT JOIN (SELECT deal_id, strftime(reporting_period, '%Y-%m-%d') AS reporting_period, COUNT(original_first_payment_date) AS parsed_populated,
        MIN(original_first_payment_date) AS earliest_parsed, MAX(original_first_payment_date) AS latest_parsed
      FROM tape GROUP BY ALL) p USING (deal_id, reporting_period)
