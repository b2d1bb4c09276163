"""Reports that need nothing but the tape, by name.

Rows of a pool report depend on their own deal and period alone, so a changed pool needs only
its own rows again.  Series reports also look at other periods or deals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from loantape.plans import banded, catalog, cube, distribution, pool, quality, surveillance, vintage

Report = Callable[[DataFrame], DataFrame]

POOL_REPORTS: dict[str, Report] = {
    "approx_pti_quantiles": distribution.approx_pti_quantiles,
    "base_cube": cube.base_cube,
    "collateral_mix": pool.collateral_mix,
    "control_register": lambda tape: quality.control_register(quality.quality_summary(tape)),
    "credit_events": pool.credit_events,
    "credit_risk_matrix": banded.credit_risk_matrix,
    "credit_score_bands": banded.credit_score_bands,
    "curated_quality_checks": quality.curated_quality_checks,
    "delinquency_buckets": banded.delinquency_buckets,
    "delinquency_kpis": pool.delinquency_kpis,
    "executive_kpis": pool.executive_kpis,
    "field_completeness": quality.field_completeness,
    "field_quality": pool.field_quality,
    "first_payment_vintage": vintage.first_payment_vintage,
    "geographic_concentration": banded.geographic_concentration,
    "kpi_cards": lambda tape: catalog.kpi_cards(pool.executive_kpis(tape)),
    "payment_to_income_profile": distribution.payment_to_income_profile,
    "performance_headline": pool.performance_headline,
    "pool_rollforward_reconciliation": quality.pool_rollforward_reconciliation,
    "portfolio_kpis": pool.portfolio_kpis,
    "quality_summary": quality.quality_summary,
    "quarterly_first_payment_vintage": vintage.quarterly_first_payment_vintage,
    "rollforward_statement": lambda tape: quality.rollforward_statement(quality.quality_summary(tape)),
    "seasoning_check": pool.seasoning_check,
    "severity_monotonic_check": pool.severity_monotonic_check,
    "top_risk_cohorts": banded.top_risk_cohorts,
    "underwriting_cohorts": banded.underwriting_cohorts,
    "underwriting_headline": pool.underwriting_headline,
    "underwriting_risk_matrix": banded.underwriting_risk_matrix,
    "vehicle_model_concentration": banded.vehicle_model_concentration,
    "vintage_headline": pool.vintage_headline,
}

SERIES_REPORTS: dict[str, Report] = {
    "cross_deal_benchmark": surveillance.cross_deal_benchmark,
    "cumulative_net_loss": surveillance.cumulative_net_loss,
    "pool_factor_curve": surveillance.pool_factor_curve,
    "prepayment_speeds": surveillance.prepayment_speeds,
    "roll_rate_matrix": surveillance.roll_rate_matrix,
}

TAPE_REPORTS = POOL_REPORTS | SERIES_REPORTS


def chosen(names: list[str] | None) -> dict[str, Report]:
    """The named tape reports; all of them without names."""
    unknown = set(names or ()) - TAPE_REPORTS.keys()
    if unknown:
        raise ValueError(f"not a tape report: {sorted(unknown)}")
    return {name: TAPE_REPORTS[name] for name in names or TAPE_REPORTS}
