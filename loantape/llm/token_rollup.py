"""Token totals by source, language and tokenizer version, maintained by signed changes.

A batch of changes is reduced to one row per group and stored under the batch's own name.
Committing a batch again replaces what it stored, so a retried batch counts once.  The
totals are the sum over batches; nothing is recounted when documents come, go or change.

Defined cases: NULL source or language is a group of its own; a NULL text counts 0 tokens;
repeated rows count each time; a group whose documents are all gone disappears.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.llm.piece_tokenizer import piece_tokenizer
from loantape.llm.tables import text_of

GROUP = ["source", "lang", "tokenizer_version"]


def token_counts(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """doc_id, source, lang, text_id (a digest of the text), tokenizer_version and tokens per document."""
    rows = docs.select("doc_id", "source", "lang", F.sha2(text_of(), 256).alias("text_id"), text_of().alias("text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:4])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        for batch in batches:
            tokens = [len(ids) // 4 for ids in tokenizer.encode(batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tokens, pa.int64())], names=[*batch.schema.names[:4], "tokens"])

    return rows.mapInArrow(count, kinds + ", tokens long").withColumn("tokenizer_version", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents whose text, group or tokenizer changed: the old count goes, the new one comes."""
    return deleted(before).unionByName(inserted(after))


def commit(changes: DataFrame, path: str, batch: str) -> None:
    """Store one batch of signed changes in the rollup at ``path``; a repeated batch replaces itself."""
    sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Current documents and tokens per source, lang and tokenizer_version."""
    return (
        spark.read.parquet(path).groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )
