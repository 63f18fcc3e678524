import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import fill_in_middle as fim


def _expected(doc_id, text):
    """The same by slicing decoded text."""
    text = text or ""
    n = len(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slices_of_decoded_text(spark, tmp_path):
    rng = np.random.default_rng(5)
    letters = list("ab <PSM>\n\té水𝄞́") + [" ", "<P", "M>"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 90))) for _ in range(300)]
    texts += [None, "", "x", "<P>", "a<M", "S> <", "水" * 70_000, "no break " * 40_000]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7), (None, "without an id", 7), (1 << 60, "large id", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, n int").write.parquet(str(tmp_path / "documents.parquet"))
    found = fim.document_fill_in_middle(spark, str(tmp_path)).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = [(i, *_expected(i, t)[:4], sha(_expected(i, t)[4]), sha(t or "")) for i, t, _ in rows]
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_cuts_at_words_and_lines(spark):
    text = " one two\nthree  four\n"
    table = spark.createDataFrame([(k, text, "old") for k in range(5)], "k long, text string, output string")
    cut = lambda unit: [fim.restored(F.col("output"), F.col("form")) == text, "n", F.split("output", "<[PSM]>")[1].alias("prefix")]
    words = fim.fill_in_middle(table, F.col("k"), F.lit(4), F.lit(False), F.lit(False), unit="word").orderBy("k").select(*cut("word")).collect()
    assert [tuple(r) for r in words] == [(True, 4, p) for p in (" ", " one ", " one two\n", " one two\nthree  ", text)]
    lines = fim.fill_in_middle(table, F.col("k"), F.lit(2), F.lit(False), F.lit(False), unit="line").orderBy("k").select(*cut("line")).collect()
    assert [r.prefix for r in lines][:3] == [" one two", " one two\nthree  four", text]


def test_ranks_equal_plain_counts():
    classes = np.random.default_rng(2).integers(0, 5, 1000).astype(np.uint8)
    matrix = fim.WaveletMatrix(classes)
    ends = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for wanted in range(6):
        assert matrix.rank(wanted, ends).tolist() == [int((classes[:e] == wanted).sum()) for e in ends]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(empty, F.lit(1), F.lit(2), F.lit(False), F.lit(False)).count() == 0
