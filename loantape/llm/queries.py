"""Each corpus operator applied to the whole `documents` table: (spark, base folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantape.llm.bpe_codec import decoded_documents, encoded_documents
from loantape.llm.exact_dedup import exact_groups
from loantape.llm.filter_audit import failure_masks, order_audit
from loantape.llm.katz_model import scored_documents
from loantape.llm.lsh_forest import near_duplicates
from loantape.llm.recompression import repeated_passages_removed
from loantape.llm.sequence_packing import packed_sequences
from loantape.llm.source_mixing import mixing_plan
from loantape.llm.tables import documents, kept
from loantape.llm.token_archive import read_archive, write_archive
from loantape.llm.token_rollup import commit, deleted, inserted, token_counts, totals
from loantape.llm.toxicity_grammar import learn, toxicity_scores
from loantape.llm.winnowing import compared_with_edits, fingerprint_text
from loantape.sources.storage import new_work_dir
from loantape.sources.tables import read_table


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words the training mix takes from every document, sources weighted 3, 1, 2 in turn."""
    plan = mixing_plan(documents(spark, base))
    taken = F.col("repeats") * F.col("size") + F.col("part")
    return plan.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source")


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut into power-of-two training sequences of at most 1024 tokens."""
    sequences = packed_sequences(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return sequences.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of identical texts; the row with the largest doc_id stays."""
    groups = exact_groups(documents(spark, base))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, base)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs, read_table(spark, base, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def group_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share four fifths of their two-word shingles."""
    groups = near_duplicates(documents(spark, base), words=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """Winnowed fingerprints of every text and of an edited copy, with their likeness."""
    found = compared_with_edits(documents(spark, base))
    return found.withColumns({
        "fingerprint": fingerprint_text(F.col("fingerprint")), "edited_fingerprint": fingerprint_text(F.col("edited_fingerprint")),
    })


def archive_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all token ids to a compressed archive and read every document back from it."""
    path = new_work_dir(spark, "token-archive")
    write_archive(documents(spark, base), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_archive(spark, path, with_tokens=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def roll_up_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token totals after two batches: all documents come in, then all but one of equal texts go."""
    path = new_work_dir(spark, "token-rollup")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = kept(token_counts(documents(spark, base), tokenizer, "byte_bpe_50k"), "token-counts")
    commit(inserted(counts), path, "arrivals")
    stays = counts.groupBy("text_id").agg(F.max("doc_id").alias("doc_id"))
    commit(deleted(counts.join(stays, ["text_id", "doc_id"], "left_anti")), path, "copies")
    return totals(spark, path)


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that stay after passages of 50 words known from earlier ones go."""
    return repeated_passages_removed(documents(spark, base)).select("doc_id", "n_words", "n_removed", "kept_sha256")


def score_language(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every text by a model that has not seen a seventh of them."""
    return scored_documents(documents(spark, base), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = decoded_documents(encoded_documents(documents(spark, base), tokenizer), tokenizer)
    return texts.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def audit_filters(spark: SparkSession, base: str) -> DataFrame:
    """Documents each quality filter removes from every source, for all 120 orders of the five."""
    return order_audit(failure_masks(documents(spark, base)), read_table(spark, base, "labels"))
