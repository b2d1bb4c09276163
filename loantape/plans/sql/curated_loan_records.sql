-- Every staged loan record typed and renamed (DuckDB dialect): the curated tape
-- before de-duplication.  Helper semantics:
--   money / ratio: TRY_CAST of the text (blanks trimmed, exponent allowed, half away from zero)
--   whole numbers: read as DECIMAL(38,18), rounded to 0 places, then narrowed to INTEGER
--   flags: exact lower-case spellings only, no padding
--   dates: regex-guarded M/YYYY (first of month) and M-D-YYYY
SELECT
  deal_id,
  CAST(reporting_period AS DATE) AS reporting_period,
  assetNumber AS asset_id,
  obligorCreditScoreType AS credit_score_type,
  obligorEmploymentVerificationCode AS employment_verification_code,
  obligorGeographicLocation AS obligor_geography,
  obligorIncomeVerificationLevelCode AS income_verification_code,
  CASE WHEN regexp_full_match(originalFirstPaymentDate, '[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(originalFirstPaymentDate, '%m/%Y') AS DATE) END AS original_first_payment_date,
  TRY_CAST(originalInterestRatePercentage AS DECIMAL(10,6)) AS original_interest_rate_pct,
  vehicleModelName AS vehicle_model,
  TRY_CAST(ROUND(TRY_CAST(vehicleModelYear AS DECIMAL(38,18)), 0) AS INTEGER) AS vehicle_model_year,
  vehicleNewUsedCode AS vehicle_new_used_code,
  vehicleTypeCode AS vehicle_type_code,
  TRY_CAST(vehicleValueAmount AS DECIMAL(18,2)) AS vehicle_value,
  vehicleValueSourceCode AS vehicle_value_source_code,
  TRY_CAST(reportingPeriodActualEndBalanceAmount AS DECIMAL(18,2)) AS current_balance,
  TRY_CAST(reportingPeriodScheduledPaymentAmount AS DECIMAL(18,2)) AS scheduled_payment,
  TRY_CAST(scheduledPrincipalAmount AS DECIMAL(18,2)) AS scheduled_principal,
  TRY_CAST(scheduledInterestAmount AS DECIMAL(18,2)) AS scheduled_interest,
  TRY_CAST(totalActualAmountPaid AS DECIMAL(18,2)) AS actual_payment,
  TRY_CAST(actualInterestCollectedAmount AS DECIMAL(18,2)) AS interest_collected,
  CASE WHEN regexp_full_match(interestPaidThroughDate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
       THEN CAST(try_strptime(interestPaidThroughDate, '%m-%d-%Y') AS DATE) END AS interest_paid_through_date,
  TRY_CAST(otherPrincipalAdjustmentAmount AS DECIMAL(18,2)) AS other_principal_adjustment,
  TRY_CAST(ROUND(TRY_CAST(paymentExtendedNumber AS DECIMAL(38,18)), 0) AS INTEGER) AS payment_extension_count,
  TRY_CAST(chargedoffPrincipalAmount AS DECIMAL(18,2)) AS charged_off_principal,
  CASE WHEN lower(repossessedIndicator) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
       WHEN lower(repossessedIndicator) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS repossessed_flag,
  CASE WHEN lower(assetSubjectDemandIndicator) IN ('true', 't', 'yes', 'y', '1') THEN TRUE
       WHEN lower(assetSubjectDemandIndicator) IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS subject_to_demand_flag,
  TRY_CAST(ROUND(TRY_CAST(originalLoanTerm AS DECIMAL(38,18)), 0) AS INTEGER) AS original_loan_term,
  TRY_CAST(ROUND(TRY_CAST(remainingTermToMaturityNumber AS DECIMAL(38,18)), 0) AS INTEGER) AS remaining_term_months,
  TRY_CAST(ROUND(TRY_CAST(obligorCreditScore AS DECIMAL(38,18)), 0) AS INTEGER) AS obligor_credit_score,
  TRY_CAST(paymentToIncomePercentage AS DECIMAL(10,6)) AS payment_to_income,
  TRY_CAST(ROUND(TRY_CAST(currentDelinquencyStatus AS DECIMAL(38,18)), 0) AS INTEGER) AS current_delinquency_days,
  TRY_CAST(actualPrincipalCollectedAmount AS DECIMAL(18,2)) AS principal_collected,
  TRY_CAST(originalLoanAmount AS DECIMAL(18,2)) AS original_loan_amount,
  TRY_CAST(reportingPeriodBeginningLoanBalanceAmount AS DECIMAL(18,2)) AS beginning_loan_balance,
  filing_id,
  record_no,
  received_at
FROM loan_records
