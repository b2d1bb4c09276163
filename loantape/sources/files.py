"""Manifest of raw documents stored as files (downloaded filings, exhibits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_manifest(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``path``: file name, path, byte size and SHA-256.

    The binary-file reader yields one row per file (content up to 2 GB), so the
    hashing spreads over files; ``glob`` filters file names (e.g. ``*.xml``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        "path",
        F.col("length").alias("byte_size"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )
