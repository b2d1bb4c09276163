"""Curation: staged all-text asset records -> the typed loan tape.

The field mapping says what every source field is called on the tape and what type it has;
each conversion is built from its mapping row.  Curation is one narrow projection (no
shuffle) of built-in expressions, in a single whole-stage-codegen span right after the scan.
Text that has no value of its type becomes NULL; ``rejected_values`` lists it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantape.functions import parse

# Source fields that the tape leaves out although they are mapped.
NOT_KEPT = {"vehicleManufacturerName"}

# Dates are filed as month-day-year, except those that name a month only.
MONTH_FIELDS = {"originalFirstPaymentDate"}

# Columns in front of and behind the mapped ones.
POOL = ["deal_id", "reporting_period"]
LINEAGE = ["filing_id", "record_no", "received_at"]


class MappedField(NamedTuple):
    """One row of the field mapping."""

    source: str
    name: str
    data_type: str

    def typed(self) -> Column:
        """The staged text as a value of the mapped type; NULL where it has none."""
        text = F.col(f"`{self.source}`")
        if self.data_type == "string":
            return text
        if self.data_type == "integer":
            return parse.whole(text)
        if self.data_type == "decimal":
            return parse.ratio(text) if self.source.endswith("Percentage") else parse.money(text)
        if self.data_type == "date":
            return parse.month_year_date(text) if self.source in MONTH_FIELDS else parse.us_date(text)
        if self.data_type == "boolean":
            return parse.flag(text)
        raise ValueError(f"{self.source} is mapped to the unknown type {self.data_type!r}")


def mapped_fields(mapping: DataFrame) -> list[MappedField]:
    """The complete rows of the mapping (a configuration table of one row per field), in its order."""
    rows = mapping.select("source_field", "curated_name", "data_type").collect()
    return [MappedField(*row) for row in rows if all(row)]


def staged_fields(staging: DataFrame, fields: list[MappedField]) -> list[MappedField]:
    """The mapped fields that ``staging`` has (exact case), in the order of its columns."""
    by_source = {field.source: field for field in fields}
    return [by_source[column] for column in staging.columns if column in by_source]


def curate(staging: DataFrame, fields: list[MappedField]) -> DataFrame:
    """Type and rename every staged record; one output row per input row.

    ``staging`` needs deal_id, reporting_period (yyyy-MM-dd text) and the lineage columns.
    Of two staged fields mapped to one name, the first in the mapping is kept.  Nothing is
    rescaled: a ratio filed as a percent stays a percent.
    """
    staged = staged_fields(staging, [f for f in fields if f.source not in NOT_KEPT])
    first = {field.name: field for field in reversed(fields) if field in staged}
    kept = [field for field in staged if first[field.name] == field]
    return staging.select(
        "deal_id",
        parse.iso_date("reporting_period").alias("reporting_period"),
        *[field.typed().alias(field.name) for field in kept],
        F.col("filing_id").cast("bigint").alias("filing_id"),
        F.col("record_no").cast("bigint").alias("record_no"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def rejected_values(staging: DataFrame, fields: list[MappedField]) -> DataFrame:
    """Every staged text that typing turns into NULL, with the record it stands in.

    Returns filing_id, record_no, deal_id, reporting_period, source_field, raw_value,
    curated_name and data_type.  Copies of a record count once.  Only rejected texts leave the
    scan, so the shuffle that drops copies holds a small part of the records.
    """
    typed = [f for f in staged_fields(staging, fields) if f.data_type != "string"]
    if not typed:
        typed = [MappedField("deal_id", "", "string")]  # rejects nothing, but has the columns
    found = F.array(*[
        F.when(
            f.typed().isNull(),
            F.struct(
                F.lit(f.source).alias("source_field"), F.col(f"`{f.source}`").alias("raw_value"),
                F.lit(f.name).alias("curated_name"), F.lit(f.data_type).alias("data_type"),
            ),
        )
        for f in typed
    ])
    rejected = F.filter(found, lambda value: value["raw_value"].isNotNull())
    records = staging.select(
        F.col("filing_id").cast("bigint").alias("filing_id"), F.col("record_no").cast("bigint").alias("record_no"),
        "deal_id", parse.iso_date("reporting_period").alias("reporting_period"), F.inline(rejected),
    )
    return records.dropDuplicates(["filing_id", "record_no", "source_field"])
