"""Byte-pair ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random
from array import array

import pytest

from loantape.llm import queries
from loantape.llm.bpe_codec import byte_pair_codec, decoded_documents, encoded_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
MARKS = [*"aab bcé ß'sİ.,!\n\t\r\x0b\x1c\x85\xa0日本1２½😀", "<|endoftext|>", "'ll", " the", " ", "  ", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_ids_and_texts_equal_the_library(path, library):
    draw, codec = random.Random(1), byte_pair_codec(path)
    for _ in range(5000):
        text = "".join(draw.choice(MARKS) for _ in range(draw.randrange(25)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == array("I", ids).tobytes(), text
        assert codec.decode(codec.encode(text)) == text
    for _ in range(1000):
        ids = [draw.randrange(50_257) for _ in range(6)]  # seldom whole characters
        assert codec.decode(array("I", ids).tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_equal_symbols_merge_from_the_left(path, library):
    codec = byte_pair_codec(path)
    for text in ("a" * 4097, "ab" * 3000, " " * 999, "=" * 77 + "-" * 78):
        assert codec.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def test_documents(spark, path):
    rows = [(1, None, "x"), (2, "", "x"), (3, "some  words\n", "x"), (3, "some  words\n", "x"), (None, "é" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = decoded_documents(encoded_documents(docs, path), path).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert encoded_documents(docs.limit(0), path).count() == 0


def test_query(spark, scratch, library):
    texts = ["one two", None, "tail \n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in queries.encode_and_decode(spark, scratch).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
