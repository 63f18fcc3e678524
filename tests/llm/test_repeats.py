import random
import re

from basketry.llm.repeats import WIDTH, remove_repeats


def plain(rows):
    """Every window compared with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - WIDTH + 1):
            window = tuple(words[at:at + WIDTH])
            if window in seen:
                gone.update(range(at, at + WIDTH))
            seen.add(window)
        out[doc_id] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    return out


def check(spark, rows):
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == plain(rows)


def test_agrees_with_comparing_all_windows(spark):
    pick = random.Random(5)
    passages = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 2) for _ in range(n)) for n in (19, 20, 21, 25, 60, 300)]
    rows = []
    for i in range(120):
        parts = [pick.choice(passages) if pick.random() < 0.5 else " ".join(str(pick.randint(0, 40)) for _ in range(pick.randint(1, 30))) for _ in range(4)]
        rows.append((i * 7 % 120, pick.choice([" ", "\n", "  "]).join(parts)))
    check(spark, rows)


def test_odd_texts(spark):
    same = " ".join(f"w{k}" for k in range(40))
    check(spark, [(1, None), (2, ""), (3, "a " * 100), (4, "a " * 19), (5, "b " + "a " * 60 + "c"), (6, "ab " * 50 + "a " * 25),
                  (7, same), (8, same), (9, same + " x"), (10, "é " * 30), (11, "  " * 45), (-3, "x " + same)])


def test_documents(spark, tiny_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
