"""Loan-tape analytics on Spark.

Turns asset-level auto-loan securitisation filings (EX-102 XML and the staged
all-text records parsed from them) into a typed, de-duplicated, partitioned
loan tape and answers surveillance questions on it — pool KPIs, banded
delinquency, vintages, concentrations, data-quality controls and profiling —
as DataFrame plans grouped per deal and reporting period.

Sub-packages:

* ``sources``   — table readers, the XML record scan and Parquet/CSV writers.
* ``functions`` — pure ``Column`` expressions: text parsing, bands, ratios,
  display formats.
* ``operators`` — reusable DataFrame steps: curation, latest-version merge,
  share of total, top-k, long-form stacking.
* ``plans``     — the composed reports (marts, controls, profiles).
* ``streaming`` — Structured Streaming jobs that keep the tape and KPIs current.
* ``jobs``      — one function per report taking ``(spark, base_dir)``.
"""

__all__ = ["jobs"]
