import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from basketry.llm import chat, decontamination, licenses, pieces, repeats, toxicity, warc
from basketry.llm import near_duplicates as near_duplicates_module
from basketry.llm.near_duplicates import near_duplicates

# All texts here are made up for the tests.
WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo") for c in ("x", "y", "z", "")]


def prose(pick, n):
    return " ".join(pick.choice(WORDS) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 60 + "</p>"
    pages = [(1, "http://a b", page), (2, None, page), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (0, "u", page + "!")]
    pages += [(i, "u", f"<html>{i} " + page * 3) for i in range(10, 40)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in warc.archive_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(pages)
    assert (found[2].record_type, found[2].refers_to) == ("revisit", 1)
    assert {r.record_type for i, r in found.items() if i != 2} == {"response"}
    assert all(found[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)


def test_damaged_record():
    with pytest.raises(ValueError):
        warc.parse_record(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n")


def test_leaks(spark):
    pick = random.Random(1)
    items = [prose(pick, n) for n in (12, 30, 31, 50)] + ["lone", "", None]
    changed = items[3].split()
    changed[0] = "other"
    texts = [prose(pick, 80) + " " + items[1] + ". " + prose(pick, 80), items[0].upper(), prose(pick, 400), None, "",
             prose(pick, 9) + " " + " ".join(changed), "a Lone, word"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 1), (1, 0), (5, 3), (6, 4)}
    assert found[0, 1].first_word == 80 and found[0, 1].similarity == 1.0 and 0.8 <= found[5, 3].similarity < 1
    assert decontamination.find_leaks(table(spark, texts), benchmark.where("item_id > 4")).count() == 0


def test_leaks_equal_a_scan_of_all_windows(spark):
    """Passages with changed words, or with their parts in another order, at any place of a document."""
    pick = random.Random(11)
    items = [prose(pick, n).split() for n in (20, 40, 80, 80)]
    texts = []
    for k in range(48):
        words = list(items[k % 4])
        cut = pick.randrange(len(words)) if k % 3 else 0
        words = words[cut:] + words[:cut]
        for _ in range(k % 5 // 2):
            words[pick.randrange(len(words))] = "changed"
        texts.append(prose(pick, pick.choice([0, 1, 30])).split() + words[k % 7 // 5:] + prose(pick, pick.choice([0, 2, 30])).split())

    def bag(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    want = {}
    for d, words in enumerate(texts):
        for i, item in enumerate(items):
            known = bag(item)
            for start in range(max(1, len(words) - len(item) + 1)):
                window = bag(words[start:start + len(item)])
                likeness = (window & known).total() / (window | known).total()
                if likeness >= 0.8:
                    want[d, i] = max(likeness, want.get((d, i), 0))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, [" ".join(w) for w in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == {k: round(v, 9) for k, v in want.items()}
    assert sum(k % 3 > 0 for k, _ in want) > 5


@pytest.mark.parametrize("text, names, allowed", [
    ("mit", ["mit"], True), ("gpl-3.0-only or mit", ["gpl-3.0-only", "mit"], True), ("(mit and gpl-2.0-only)", ["mit", "gpl-2.0-only"], False),
    ("mit or gpl-2.0-only and gpl-3.0-only", ["mit", "gpl-2.0-only", "gpl-3.0-only"], True),
    ("apache-2.0 with llvm-exception and isc end", ["apache-2.0", "isc"], True)])
def test_licence_expressions(text, names, allowed):
    assert licenses.parse_expression(text) == (names, allowed)


def test_incomplete_licence_expressions():
    assert [licenses.parse_expression(t) for t in ("", "(mit", "mit or", "and mit")] == [None] * 4


def test_licence_scan(spark):
    rows = licenses.scan_licenses(table(spark, ["Apache License, MIT-License cc by\ncc by-nc", "SPDX-License-Identifier: MIT OR ISC\n", None])).orderBy("doc_id").collect()
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (9, 4, 0, 6, "apache,cc-by,mit")
    assert rows[0].labels == "apache,cc-by,cc-by-nc,mit" and rows[1].labels == "isc,mit" and rows[1].score == 1.0
    assert tuple(rows[2])[1:8] == (0, 0, None, None, "", "", 0.0)


def test_near_duplicates_match_comparing_all_pairs(spark):
    pick = random.Random(3)
    texts = [None, "", "one", "One", "two words", "one"]
    for _ in range(12):
        base = prose(pick, 60).split()
        for _ in range(6):
            words = list(base)
            for _ in range(pick.randint(0, 6)):
                words[pick.randrange(60)] = "new" + str(pick.random())
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = [new if f == old else f for f in first]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts), words=2).collect()}
    assert found == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_number_of_orders_does_not_depend_on_the_documents(spark, monkeypatch):
    seen, search = [], near_duplicates_module.forest_neighbours
    monkeypatch.setattr(near_duplicates_module, "forest_neighbours", lambda *a, **k: seen.append(k.get("shift", 0)) or search(*a, **k))
    near_duplicates(table(spark, ["one two three", "four five six"]), words=2)
    assert seen == [0, *near_duplicates_module.SHIFTS]


def test_chat_round_trip():
    for text in ("</s>[INST] ok [/INST]", "<\\s>", "<|im_end|>\n", "<", "<\\\\/s>", "", "<<SYS>>", "a\n<|im_start|>user\nb"):
        segment, start, end = chat.render_turn("us%0A\ner", text)
        assert chat.parse_turns(segment * 2) == [("us%0A\ner", text)] * 2
        assert chat.unescape(segment[start:end]) == text
        assert not any(c in segment[start:end] for c in chat.CONTROLS)


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(6)
    rows = []
    for i in range(900):
        words = prose(pick, pick.randint(1, 80)).split()
        if i % 3 == 0:
            words[pick.randrange(len(words))] = pick.choice(["vile", "grim!", "Foul"])
        rows.append((i, " ".join(words), pick.choice(["en", None]), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, "en", None), (901, "", None, None)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 5 > 0)
    scored = toxicity.score_toxicity(docs, model).collect()
    held = [r for r in scored if r.doc_id % 5 == 0 and r.toxic is not None]
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) > 0.95 * len(held)
    odd = {r.score for r in scored if not r.text}
    assert len(odd) == 1 and 0 <= odd.pop() < 0.5


def test_toxicity_thresholds_cover_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 80)
    pick = random.Random(9)
    rows = [(i, prose(pick, 20) + (" vile" if i % 3 == 0 else ""), f"rare{i // 30}" if i < 300 else "en", int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert set(model.thresholds) == {"en", *(f"rare{k}" for k in range(10))}
    found = toxicity.score_toxicity(docs, model).withColumn("found", toxicity.is_toxic(model).cast("int"))
    assert found.where("found = toxic").count() > 0.95 * len(rows)


def test_pieces_equal_the_library():
    model = pieces.Pieces.load(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for text in ("Hello  world", " x\n\ty ", "日本語😀", "a" * 300, "hello" * 50 + "世" * 30, zlib.compress(b"noise" * 99).hex()):
        words = pieces.WORD.findall(" " + text)
        known = pieces.encode_words(words, model)
        ids = [i for w in words for i in known[w]]
        assert ids == library.encode(text) and pieces.decode(ids, model) == text


def test_unigram_pieces_have_the_best_sum():
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "aba": -5.5, "ba": -3.5, "bab": -9.0}
    model = pieces.Pieces.build(list(scores.items()))
    names = list(scores)

    def best(text):
        return max(((scores[p] + best(text[len(p):])[0], [p, *best(text[len(p):])[1]]) for p in scores if text.startswith(p)), default=(0.0, [])) if text else (0.0, [])

    for text in ("abab", "babab", "aabba", "abaab"):
        ids = pieces.encode_words([text], model)[text]
        assert sum(scores[names[i]] for i in ids) == best(text)[0] and "".join(names[i] for i in ids) == text


def test_documents_keep_exact_text(spark):
    rows = pieces.encode_documents(table(spark, ["▁ a", None, "", "x " * 3000]), pieces.Pieces.load(pieces.default_model())).collect()
    assert all(r.exact for r in rows) and [r.n_pieces for r in rows][1:3] == [0, 0]


def test_documents_without_an_id(spark, tmp_path):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (3, text), (None, "other words"), (None, None), (5, text + " end")], "doc_id long, text string")
    found = sorted(near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert sorted((tuple(r) for r in found), key=str) == sorted([(None, 3), (3, 3), (None, None), (None, None), (5, 3)], key=str)
    cut = repeats.remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in cut) == [("3", 60, 0), ("5", 61, 60), ("None", 0, 0), ("None", 2, 0), ("None", 60, 0)]
    pages = [(None, "u", text), (4, "u", text), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    records = warc.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((str(r.page_id), r.record_type) for r in records) == [("4", "response"), ("None", "response"), ("None", "response")]
