"""Runnable reports: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the stored tables as ``<name>.parquet`` (loan_records,
filing_chunks, filings, deals, field_mapping).  Reports over the loan tape build
it the same way: curate every staged record, then keep the latest version per
deal, period and asset.  Nothing here collects data; callers decide whether to
show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loantape import monthly
from loantape.operators.curate import MappedField, curate, mapped_fields, rejected_values
from loantape.operators.history import merge_versions
from loantape.operators.upsert import latest_versions
from loantape.plans import banded, catalog, cube, distribution, drift, early_warning, forecast, loans, pool, profile, quality, surveillance, vintage, waterfall
from loantape.sources import filing_xml, sinks, storage, tables
from loantape.streaming import tape_stream, xml_stream


def mapping(spark: SparkSession, base: str) -> list[MappedField]:
    """What each source field is called on the tape, and its type."""
    return mapped_fields(tables.field_mapping(spark, base))


def curated_records(spark: SparkSession, base: str) -> DataFrame:
    """Every staged record typed and renamed (repeats and old versions included)."""
    return curate(tables.loan_records(spark, base), mapping(spark, base))


def tape(spark: SparkSession, base: str) -> DataFrame:
    """The current loan tape: curated, repeats dropped, latest version per asset."""
    return latest_versions(curated_records(spark, base))


# --- staging and tape -------------------------------------------------------

def curate_loan_tape(spark: SparkSession, base: str) -> DataFrame:
    """Every staged record typed and renamed into the curated columns, repeats included."""
    return curated_records(spark, base)


def upsert_loan_tape(spark: SparkSession, base: str) -> DataFrame:
    """The tape: repeats once, the latest received version per deal, period and asset."""
    return tape(spark, base)


def tape_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every record with its validity, stored by deal and period."""
    path = f"{storage.new_work_dir(spark, 'tape-history')}/history"
    merge_versions(spark, curated_records(spark, base), path)
    return tables.read_pools(spark, path)


def rejected_source_values(spark: SparkSession, base: str) -> DataFrame:
    """Staged texts that typing turns into NULL, counted per pool and field.

    The single rejected values are stored with their records first, so that each can be looked up.
    """
    path = f"{storage.new_work_dir(spark, 'rejected-values')}/values"
    sinks.write_parquet(rejected_values(tables.loan_records(spark, base), mapping(spark, base)), path, "zstd")
    return quality.rejected_value_counts(spark.read.parquet(path))


# --- pool headline reports --------------------------------------------------

def delinquency_kpis(spark, base):
    """30+/60+/90+ loan counts, balances and balance-weighted percentages — from the tape."""
    return pool.delinquency_kpis(tape(spark, base))


def credit_events(spark, base):
    """Repossessions, extensions, charge-offs and charged-off principal — from the tape."""
    return pool.credit_events(tape(spark, base))


def portfolio_kpis(spark, base):
    """Counts, balance, average balance, weighted rate (as a ratio), vehicle value, losses — from the tape."""
    return pool.portfolio_kpis(tape(spark, base))


def executive_kpis(spark, base):
    """Asset count, balance, APR in percent, charge-offs and delinquency rates (doubles) — from the tape."""
    return pool.executive_kpis(tape(spark, base))


def performance_headline(spark, base):
    """Pool balance and 30+/60+/90+ delinquent balances with their percentages — from the tape."""
    return pool.performance_headline(tape(spark, base))


def underwriting_headline(spark, base):
    """Balance, sub-600 score exposure, 30+ balance, balance-weighted score and PTI — from the tape."""
    return pool.underwriting_headline(tape(spark, base))


def vintage_headline(spark, base):
    """Loans, earliest/latest first payment and loans paying first after the period — from the tape."""
    return pool.vintage_headline(tape(spark, base))


def severity_monotonic_check(spark, base):
    """90+ <= 60+ <= 30+ delinquent balance (negative balances can break it) — from the tape."""
    return pool.severity_monotonic_check(tape(spark, base))


def seasoning_check(spark, base):
    """Months since first payment (range) and loans whose first payment is after the period — from the tape."""
    return pool.seasoning_check(tape(spark, base))


def field_quality(spark, base):
    """Populated counts of key fields plus credit-score and delinquency-day ranges — from the tape."""
    return pool.field_quality(tape(spark, base))


def collateral_mix(spark, base):
    """Counts, balances, shares and average value by new/used and vehicle type code — from the tape."""
    return pool.collateral_mix(tape(spark, base))


# --- distributions ----------------------------------------------------------

def payment_to_income_profile(spark, base):
    """Counts, min, quartiles, median, 95th percentile and max of PTI as filed — from the tape."""
    return distribution.payment_to_income_profile(tape(spark, base))


def approx_pti_quantiles(spark, base):
    """Approximate PTI quantiles with bounded memory per group (rank error <= n/accuracy) — from the tape."""
    return distribution.approx_pti_quantiles(tape(spark, base))


def approx_distinct_assets(spark, base):
    """Estimated distinct asset numbers per deal and period, on raw records — from the staged records as stored."""
    return distribution.approx_distinct_assets(tables.loan_records(spark, base))


# --- banded reports ---------------------------------------------------------

def credit_risk_matrix(spark, base):
    """Balance, pool share and 30+/60+/90+ balance-weighted delinquency by score band — from the tape."""
    return banded.credit_risk_matrix(tape(spark, base))


def credit_score_bands(spark, base):
    """Loan and balance distribution, simple average score and 30+ rate by score band — from the tape."""
    return banded.credit_score_bands(tape(spark, base))


def delinquency_buckets(spark, base):
    """Loan count, balance and (rounded) shares by days-past-due bucket — from the tape."""
    return banded.delinquency_buckets(tape(spark, base))


def delinquency_distribution(spark, base):
    """Overview bucket table: counts, balances (double) and unrounded balance shares — from the tape."""
    return banded.delinquency_distribution(tape(spark, base))


def performance_delinquency(spark, base):
    """Bucket table with display order, as the credit-performance view shows it — from the tape."""
    return banded.performance_delinquency(tape(spark, base))


def credit_score_exposure(spark, base):
    """Counts, balances and unrounded balance shares by score band — from the tape."""
    return banded.credit_score_exposure(tape(spark, base))


def performance_by_score(spark, base):
    """Unrounded 30+ delinquency rate by score band with display order — from the tape."""
    return banded.performance_by_score(tape(spark, base))


def underwriting_risk_matrix(spark, base):
    """Full score x PTI band grid (Unknown kept) with average PTI, share and 30+/60+ rates — from the tape."""
    return banded.underwriting_risk_matrix(tape(spark, base))


def underwriting_cohorts(spark, base):
    """Unrounded score x PTI cohort table: average PTI, 30+ balance, share, rates — from the tape."""
    return banded.underwriting_cohorts(tape(spark, base))


def top_risk_cohorts(spark, base):
    """Material cohorts (>= min_loans) ranked by 30+ balance; shares taken before filtering — from the tape."""
    return banded.top_risk_cohorts(tape(spark, base))


def material_risk_contributors(spark, base, min_loans: int = 100):
    """Top cohorts with loan_count >= min_loans and positive 30+ balance, labelled — from the tape."""
    return banded.material_risk_contributors(banded.underwriting_cohorts(tape(spark, base)), min_loans)


def risk_heatmap(spark, base, min_loans: int = 100):
    """Fixed 6x6 grid of 30+ rates (score band rows x PTI band columns), material cells only — from the tape."""
    return banded.risk_heatmap(banded.underwriting_cohorts(tape(spark, base)), min_loans)


def geographic_concentration(spark, base):
    """Top states by balance; rows without a state are excluded, also from the share base — from the tape."""
    return banded.geographic_concentration(tape(spark, base))


def vehicle_model_concentration(spark, base):
    """Top vehicle models by balance; a missing model is its own group — from the tape."""
    return banded.vehicle_model_concentration(tape(spark, base))


# --- vintages ---------------------------------------------------------------

def first_payment_vintage(spark, base):
    """Annual vintage table with rounded shares, seasoning, weighted score/PTI, rates — from the tape."""
    return vintage.first_payment_vintage(tape(spark, base))


def quarterly_first_payment_vintage(spark, base):
    """Quarterly vintage table with 'Qn' and 'YYYY Qn' labels, rounded — from the tape."""
    return vintage.quarterly_first_payment_vintage(tape(spark, base))


def annual_vintage(spark, base):
    """Unrounded annual vintage table (doubles) — from the tape."""
    return vintage.annual_vintage(tape(spark, base))


def quarterly_vintage(spark, base):
    """Unrounded quarterly vintage table with integer quarter and 'YYYY Qn' label — from the tape."""
    return vintage.quarterly_vintage(tape(spark, base))


def vintage_rate_long(spark, base):
    """Melt the annual vintage 30+/60+/90+ rates into (measure, rate) rows — from the tape."""
    return vintage.vintage_rate_long(vintage.annual_vintage(tape(spark, base)))


# --- quality and reconciliation ----------------------------------------------

def staging_quality_checks(spark, base):
    """Records, distinct assets, missing ids and balances on the raw staged text — from the staged records as stored."""
    return quality.staging_quality_checks(tables.loan_records(spark, base))


def curated_quality_checks(spark, base):
    """Records, unique assets, missing ids, missing and negative balances — from the tape."""
    return quality.curated_quality_checks(tape(spark, base))


def pool_rollforward_reconciliation(spark, base):
    """Balance reduction vs principal, charge-offs and adjustments, with PASS/FAIL — from the tape."""
    return quality.pool_rollforward_reconciliation(tape(spark, base))


def reconciliation_probe(spark, base):
    """Roll-forward inputs with populated counts, original loan total and difference — from the tape."""
    return quality.reconciliation_probe(tape(spark, base))


def overview_quality(spark, base):
    """Basic counts plus the roll-forward difference as a double — from the tape."""
    return quality.overview_quality(tape(spark, base))


def quality_summary(spark, base):
    """The 16-metric summary that feeds the control register and reconciliation views — from the tape."""
    return quality.quality_summary(tape(spark, base))


def control_register(spark, base):
    """Six controls per pool: result text, threshold text and PASS/FAIL — from the tape."""
    return quality.control_register(quality.quality_summary(tape(spark, base)))


def field_completeness(spark, base):
    """Seven key fields: populated count and completeness percent — from the tape."""
    return quality.field_completeness(tape(spark, base))


def rollforward_statement(spark, base):
    """Eight-line reconciliation statement (measure, amount) — from the tape."""
    return quality.rollforward_statement(quality.quality_summary(tape(spark, base)))


def rollforward_steps(spark, base):
    """Five-step balance waterfall: beginning, signed moves, ending — from the tape."""
    return quality.rollforward_steps(quality.quality_summary(tape(spark, base)))


def date_parse_diagnostic(spark, base):
    """Raw first-payment text (populated, distinct, smallest samples) vs parsed dates — from the tape and the staged records as stored."""
    return quality.date_parse_diagnostic(tables.loan_records(spark, base), tape(spark, base))


def tape_assertions(spark, base):
    """Expected tape properties per pool: passed flag and the observed count or amount — from the tape and the staged records as stored."""
    return quality.tape_assertions(tables.loan_records(spark, base), tape(spark, base))


def duplicate_record_report(spark, base):
    """Exact repeats and multi-version assets among the staged records — from the staged records as stored."""
    return quality.duplicate_record_report(tables.loan_records(spark, base))


def amendment_changes(spark, base):
    """Each curated field an amendment changed: old (first filing) and new (kept) value — from all curated records."""
    return quality.amendment_changes(curated_records(spark, base))


# --- surveillance across periods -----------------------------------------------

def roll_rate_matrix(spark, base):
    """Share of loans moving from each delinquency bucket to each bucket (or exiting) — from the tape."""
    return surveillance.roll_rate_matrix(tape(spark, base))


def cumulative_net_loss(spark, base):
    """Charged-off principal to date as a percent of the deal's initial pool balance — from the tape."""
    return surveillance.cumulative_net_loss(tape(spark, base))


def prepayment_speeds(spark, base):
    """Unscheduled principal as SMM and annualised CPR (in percent), with payoffs — from the tape."""
    return surveillance.prepayment_speeds(tape(spark, base))


def cross_deal_benchmark(spark, base):
    """Each deal against its peers in the same period: 30+ rate, peer median and rank — from the tape."""
    return surveillance.cross_deal_benchmark(tape(spark, base))


def pool_factor_curve(spark, base):
    """Pool factor (balance / initial balance) and change against the previous month end — from the tape."""
    return surveillance.pool_factor_curve(tape(spark, base))


def credit_enhancement_waterfall(spark, base):
    """Collections paid to each deal's notes by rank, and every class's credit enhancement — from the tape, note terms and recoveries."""
    terms, notes, recoveries = (tables.read_table(spark, base, t) for t in ("deal_terms", "note_classes", "recoveries"))
    return waterfall.credit_enhancement_waterfall(tape(spark, base), terms, notes, recoveries)


def note_payoff_forecast(spark, base):
    """When each note class is paid off, its average life and any shortfall — from the tape, its cash flow forecast and the note terms."""
    terms, notes, recoveries = (tables.read_table(spark, base, t) for t in ("deal_terms", "note_classes", "recoveries"))
    return waterfall.note_payoff_forecast(tape(spark, base), terms, notes, recoveries)


def delinquency_early_warning(spark, base):
    """Chance of every open loan to be 30 days late or charged off next month, and whether it was — from the tape."""
    return early_warning.delinquency_early_warning(tape(spark, base))


def loan_performance_history(spark, base):
    """Every loan's payment history as text, its worst delinquency, charge-offs and outcome — from the tape."""
    return loans.loan_performance_history(tape(spark, base))


def static_pool_net_loss(spark, base):
    """Charge-offs less recoveries to date per first-payment quarter, in percent of the original amount — from the tape and recoveries."""
    return loans.static_pool_net_loss(tape(spark, base), tables.read_table(spark, base, "recoveries"))


def loan_continuity_exceptions(spark, base):
    """Loans whose balance or terms don't carry over from the month before, that vanish, or that return — from the tape."""
    return loans.loan_continuity_exceptions(tape(spark, base))


def recovery_curve(spark, base):
    """Share of charged-off principal recovered by months since the charge-off — from the tape and recoveries."""
    return loans.recovery_curve(tape(spark, base), tables.read_table(spark, base, "recoveries"))


def field_drift_report(spark, base):
    """Share of NULLs and distance of each field's values from those of the month before — from the tape."""
    # Dealt out by pool before versions are compared, the records need no other shuffle until months meet.
    return drift.field_drift_report(latest_versions(curated_records(spark, base).repartition("deal_id", "reporting_period")))


def pool_cashflow_forecast(spark, base):
    """Monthly interest, principal, losses and balance of the open loans until the last one ends — from the tape."""
    return forecast.pool_cashflow_forecast(tape(spark, base))


def pool_stratification(spark, base):
    """Loans and balance by original term, model year and whole percent of interest — from the tape."""
    return banded.pool_stratification(tape(spark, base))


def base_cube(spark, base):
    """Additive cube by deal, period, bands, bucket and vintage — from the tape."""
    return cube.base_cube(tape(spark, base))


def monthly_surveillance_run(spark: SparkSession, base: str) -> DataFrame:
    """The monthly cycle from nothing: XML parsed, tape merged, every report published; one row per pool."""
    store = storage.new_work_dir(spark, "monthly-run")
    monthly.run_cycle(spark, base, store)
    return monthly.cycle_summary(spark, store)


# --- raw filings: ingestion and profiles ------------------------------------------

def mapped_source_fields(spark: SparkSession, base: str) -> list[str]:
    """Source fields of the field mapping (a configuration table of one row per field)."""
    rows = tables.field_mapping(spark, base).select("source_field").collect()
    return [r.source_field for r in rows]


def ingest_filing_xml(spark, base):
    """Asset records parsed from the raw XML documents into all-text staging rows (malformed records left out)."""
    staging, _ = filing_xml.staging_records(
        tables.filing_chunks(spark, base), tables.filings(spark, base), mapped_source_fields(spark, base)
    )
    return staging


def first_records_sample(spark, base, n: int = 100):
    """The first n parsed records in document order, staging-shaped."""
    chunks = filing_xml.first_record_chunks(tables.filing_chunks(spark, base), n)
    staging, _ = filing_xml.staging_records(chunks, tables.filings(spark, base), mapped_source_fields(spark, base))
    return staging.orderBy("filing_id", "record_no").limit(n)


def field_inventory(spark, base):
    """Per direct child field: presence, non-null occurrences, percentages, 3 first samples — from the raw XML chunks."""
    return profile.field_inventory(tables.filing_chunks(spark, base))


def candidate_fields(spark, base):
    """Finance-relevant fields ranked by presence, then completeness, then name — from the raw XML chunks."""
    return profile.candidate_fields(profile.field_inventory(tables.filing_chunks(spark, base)))


def reconciliation_field_candidates(spark, base):
    """Balance / principal / amount fields usable for a roll-forward, sorted by name — from the raw XML chunks."""
    return profile.reconciliation_field_candidates(profile.field_inventory(tables.filing_chunks(spark, base)))


def element_frequency(spark, base):
    """The k most frequent element names with document counts and most frequent parent — from the raw XML chunks."""
    return profile.element_frequency(tables.filing_chunks(spark, base))


def document_headers(spark, base):
    """Root element, prefix, namespace declarations, other attributes, record count — from the raw XML chunks."""
    return profile.document_headers(tables.filing_chunks(spark, base))


def field_paths(spark, base):
    """For each target field: found, first value, parent, grandparent, root-to-field path — from the raw XML chunks."""
    return profile.field_paths(tables.filing_chunks(spark, base), tables.field_mapping(spark, base))


def record_field_sampler(spark, base):
    """Every non-blank direct child of the first k well-formed records, in order — from the raw XML chunks."""
    return profile.record_field_sampler(tables.filing_chunks(spark, base))


def mapping_validation(spark, base):
    """Field-mapping issues: fields no document carries, incomplete entries, duplicate curated names."""
    chunks = tables.filing_chunks(spark, base)
    return profile.mapping_validation(tables.field_mapping(spark, base), profile.document_child_fields(chunks))


def staging_column_check(spark, base):
    """FOUND / NOT FOUND for each proposed source field against the staging columns — from the staged records as stored."""
    return profile.staging_column_check(tables.field_mapping(spark, base), tables.loan_records(spark, base).columns)


def curated_schema_description(spark, base):
    """One row per column of ``df``: name and Spark type name (e.g. 'decimal(18,2)') — from all curated records."""
    return catalog.schema_description(spark, curated_records(spark, base))


def staging_peek(spark, base):
    """The first n staged records by arrival (five key columns) with the total count — from the staged records as stored."""
    return catalog.staging_peek(tables.loan_records(spark, base))


def raw_document_manifest(spark, base):
    """Byte size and SHA-256 of each document's full text (chunks joined in seq order) — from the raw XML chunks and the filing index."""
    return catalog.raw_document_manifest(tables.filing_chunks(spark, base), tables.filings(spark, base))


def filing_document_urls(spark, base):
    """Archive URL from issuer CIK (no leading zeros), accession (no dashes), file name — from the filing index."""
    return catalog.filing_document_urls(tables.filings(spark, base))


def filing_coverage(spark, base):
    """Per deal and month: filings arrived, days until filed, amendments, and whether their records are loaded — from the filing index."""
    return catalog.filing_coverage(tables.filings(spark, base), tables.loan_records(spark, base), tables.filing_chunks(spark, base))


def deal_directory(spark, base):
    """One row per deal: sponsor and depositor flattened, asset-data file, document count — from the deal dimension."""
    return catalog.deal_directory(tables.deals(spark, base))


def kpi_cards(spark, base):
    """Card texts: compact pool balance, average balance, APR and delinquency percents — from the tape."""
    return catalog.kpi_cards(pool.executive_kpis(tape(spark, base)))


# --- streaming ------------------------------------------------------------------

def stream_loan_tape(spark, base):
    """Build the tape by streaming ``loan_records`` through the merge; return the final tape."""
    return tape_stream.stream_loan_tape(spark, base)


def stream_delinquency_monitor(spark, base):
    """Stream ``loan_records`` and maintain delinquency KPIs per pool; return the final KPIs."""
    return tape_stream.stream_delinquency_monitor(spark, base)


def stream_filing_xml(spark, base):
    """Stream ``filing_chunks`` into a staging table; return the final staging rows."""
    return xml_stream.stream_filing_xml(spark, base)
