"""Rows keep their own ids, whether missing, repeated or too large for a double."""

import os

from basketry.llm.chat import conversation_digests, format_conversations
from basketry.llm.licenses import scan_licenses
from basketry.llm.pieces import Pieces, default_model, encode_documents
from basketry.llm.repeats import remove_repeats

IDS = [1152921504606846977, None, 2, 2, None, -5]


def _same(found, column="doc_id"):
    return sorted((r[column] for r in found.collect()), key=str) == sorted(IDS, key=str)


def test_documents_keep_their_ids(spark):
    table = spark.createDataFrame([(i, f"MIT License {k}") for k, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)
    assert _same(scan_licenses(table))
    if "TOKENIZER_DIR" in os.environ:
        assert _same(encode_documents(table, Pieces.load(default_model())))


def test_conversations_keep_their_ids(spark):
    turns = spark.createDataFrame([(i, 0, "user", "hello") for i in IDS], "conv_id long, turn int, role string, text string").coalesce(1)  # made up for the test
    found = conversation_digests(format_conversations(turns)).collect()
    assert {r.conv_id: r.n_turns for r in found} == {1152921504606846977: 1, None: 2, 2: 2, -5: 1}


def test_of_equal_rows_the_first_stays_whole(spark):
    text = " ".join(f"w{k}" for k in range(40))
    for parts in (1, 2):
        table = spark.createDataFrame([(5, text), (5, text), (7, text), (3, "short"), (None, text)], "doc_id long, text string").repartition(parts)
        found = sorted(((r.doc_id, r.n_removed) for r in remove_repeats(table).collect()), key=str)
        assert found == [(3, 0), (5, 0), (5, 40), (7, 40), (None, 0)]
