"""From raw documents to packed training sequences.

Every stage takes (spark, documents, folder of the stored tables) and returns a DataFrame;
`run` writes each result as Parquet in the shared working folder and starts the next stage
from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loantape.llm import exact_dedup, lsh_forest, sequence_packing, source_mixing, toxicity_grammar
from loantape.llm.tables import documents, kept
from loantape.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return toxicity_grammar.without_toxic(docs, read_table(spark, base, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return lsh_forest.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return source_mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return sequence_packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
