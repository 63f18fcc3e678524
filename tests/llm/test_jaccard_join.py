import re
from collections import defaultdict

import numpy as np
import pytest

from basketry.llm.jaccard_join import document_jaccard_components, jaccard_components


def _expected(rows, words, percent):
    """Components by comparing all pairs of sets."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(rows)))
    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                label[top(i)] = top(j)
    ids = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        ids[top(i)].append(doc_id)
    named = {k: min((d for d in v if d is not None), default=None) for k, v in ids.items()}
    return [(doc_id, len(s), named[top(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))]


def _rows(seed):
    """Made-up texts: originals, copies with some words changed, and a long passage that most texts share."""
    rng = np.random.default_rng(seed)
    text = lambda n: [f"W{k}" for k in rng.integers(0, 400, n)]
    passage, texts = text(60), []
    for _ in range(12):
        original = text(rng.integers(20, 120)) + passage * int(rng.integers(0, 2))
        for changes in rng.integers(0, 7, 9):
            copy = list(original)
            for at in rng.integers(0, len(copy), changes):
                copy[at] = f"x{rng.integers(0, 10_000)}"
            texts.append(" ".join(copy))
    template = text(100)
    texts += [" ".join(w if k != i else f"own{i}" for k, w in enumerate(template)) for i in range(40)]  # alike only by way of the template
    texts += [" ".join(template), "a", "A", "a b", "a b c", "a\tb  C", "", None, " \n"]
    rows = list(enumerate(texts))
    return rows + [(3, texts[3]), (3, texts[40]), (None, texts[5]), (None, "no id here at all"), (None, None), (1 << 60, texts[100])]


@pytest.mark.parametrize("seed, words, percent", [(1, 3, 90), (2, 5, 80), (3, 2, 70)])
def test_equals_comparison_of_all_pairs(spark, seed, words, percent):
    rows = _rows(seed)
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    found = sorted(map(tuple, jaccard_components(table, words, percent).collect()), key=lambda r: tuple(map(str, r)))
    assert found == sorted(_expected(rows, words, percent), key=lambda r: tuple(map(str, r)))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_jaccard_components(spark, str(tmp_path)).collect() == []
