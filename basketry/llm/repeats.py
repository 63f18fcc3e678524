"""Long passages that repeat within or across documents, found by recompression.

Every text is compressed in rounds by the same rules: runs of one word get a
name, then pairs of neighbouring symbols do. A name is a hash of what it stands
for, so all tasks give equal passages equal names, and whether two neighbours
pair up depends on them alone. Equal passages are therefore compressed alike but
for a few words at their ends. Neighbouring windows of words that share an interior
symbol form a range. Most ranges of a repeated passage are equal as a whole; only
where a symbol occurs in different ranges are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tables import broadcast_if_small, read_texts, release_shuffles, stored
from basketry.llm.words import hash_words, mix, span_hashes, text_chunks
from basketry.operators.ranking import global_row_number

WIDTH = 20
ROUNDS = 2
MARGIN = 2 ** ROUNDS  # words at either end of a passage whose symbols may depend on what surrounds it


def name_symbols(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols left after all rounds, by rank, and how many words each stands for; longer symbols rank lower.

    ``owner`` tells texts apart. Runs of one word keep the same name whatever
    their length and pair with nothing.
    """
    change = np.ones(len(words), bool)
    change[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(change)
    length = np.diff(np.append(first, len(words)))
    run = length > 1
    symbols, owner, size = np.where(run, mix(words[first] + np.uint64(1)), words[first]), owner[first], np.where(run, 2, 1)
    for k in range(ROUNDS):
        left = (mix(symbols + np.uint64(k + 2)) & np.uint64(1)).astype(bool)
        pair = left[:-1] & ~left[1:] & ~run[:-1] & ~run[1:] & (owner[:-1] == owner[1:])
        at = np.flatnonzero(pair)
        symbols[at] = mix(symbols[at] * np.uint64(3) + symbols[at + 1])
        size[at] += size[at + 1]
        length[at] += length[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, owner, size, length, run = symbols[keep], owner[keep], size[keep], length[keep], run[keep]
    rank = (np.uint64(2 ** ROUNDS) - size.astype(np.uint64)) << np.uint64(60) | symbols >> np.uint64(4)
    return rank, length


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


def symbol_ranges(documents: DataFrame) -> DataFrame:
    """All windows, as ranges (``low`` to ``high``, exclusive) that share the lowest-ranked ``symbol`` inside them.

    ``whole`` is a hash of all words of a range. Windows that also start earlier in
    the same batch of texts are ``later`` at once and get a symbol of their own. So
    a passage that fills many documents reaches the shuffle once per batch.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch["doc_id"]))
            ids = batch["doc_id"].to_numpy()
            for first, last, data, offsets in text_chunks(batch["text"]):
                hashes, words = hash_words(data, offsets)
                if len(hashes) < WIDTH:
                    continue
                owner = np.repeat(np.arange(last - first), np.diff(words))
                symbols = _lowest(np.repeat(*name_symbols(hashes, owner)), WIDTH - 2 * MARGIN)[MARGIN:len(hashes) - WIDTH + 1 + MARGIN]
                at = np.flatnonzero(owner[:len(symbols)] == owner[WIDTH - 1:])
                if not len(at):
                    continue
                later = np.ones(len(at), bool)
                later[np.unique(span_hashes(hashes, at, at + WIDTH), return_index=True)[1]] = False
                symbols = np.where(later, np.uint64(0), symbols[at])
                change = np.flatnonzero((np.diff(at) > 1) | (symbols[1:] != symbols[:-1]) | (later[1:] != later[:-1])) + 1
                low, last_one = np.append(0, change), np.append(change, len(at)) - 1
                symbols, later, low, high = symbols[low], later[low], at[low], at[last_one] + 1
                base, doc = words[owner[low]], ids[first + owner[low]]
                symbols = np.where(later, mix(mix(doc.astype(np.uint64)) + (low - base).astype(np.uint64)), symbols)
                yield _batch(symbol=symbols, whole=span_hashes(hashes, low, high + WIDTH - 1), later=later, doc_id=doc, low=low - base, high=high - base)

    return documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(find, "symbol long, whole long, later boolean, doc_id long, low long, high long")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Windows of ``WIDTH`` words whose words also start earlier: in a document with a smaller doc_id or further up.

    Returns ranges of them by ``doc_id``: ``low`` to ``high``, exclusive.
    """
    place = F.struct("doc_id", "low")
    same_symbol, same_words = Window.partitionBy("symbol"), Window.partitionBy("symbol", "whole")
    judged = symbol_ranges(documents).withColumn("mixed", F.min("whole").over(same_symbol) != F.max("whole").over(same_symbol))
    judged = judged.withColumn("later", F.col("later") | (place > F.min(place).over(same_words))).where("later or mixed")
    judged = stored(judged.select("doc_id", "low", "high", "later"), "ranges")
    unsure = stored(judged.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), "unsure")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ranges = batch["doc_id"].to_numpy(), batch["ranges"]
            for first, last, data, offsets in text_chunks(batch["text"]):
                hashes, words = hash_words(data, offsets)
                some = ranges.slice(first, last - first)
                base = np.repeat(words[:-1], some.value_lengths().to_numpy())
                low, high = (some.flatten().field(k).to_numpy() + base for k in (0, 1))
                at = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange((high - low).sum())
                owner = np.searchsorted(words, at, "right") - 1
                yield _batch(one=span_hashes(hashes, at, at + WIDTH), two=span_hashes(mix(hashes), at, at + WIDTH, seed=1),
                             doc_id=ids[first + owner], low=at - words[owner])

    release_shuffles(documents.sparkSession)
    windows = documents.select("doc_id", "text").join(unsure.hint("merge"), "doc_id").select("doc_id", "text", "ranges")  # long lists: too much to broadcast
    windows = windows.mapInArrow(compare, "one long, two long, doc_id long, low long")
    windows = windows.withColumn("first", F.min(place).over(Window.partitionBy("one", "two"))).where(place > F.col("first"))
    later = judged.where("later").select("doc_id", "low", "high").union(windows.select("doc_id", "low", F.col("low") + 1))
    before = Window.partitionBy("doc_id").orderBy("low", "high")
    apart = F.col("low") > F.coalesce(F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    joined = later.withColumn("apart", apart.cast("int")).withColumn("island", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("doc_id", "island").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("island")


def _told_apart(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with a number of their own as ``doc_id``, in the order of the ids, and the id of each number."""
    rows = stored(documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "rows")
    named = rows.select("doc_id", "row").where("doc_id is not null")
    numbers = stored(global_row_number(named, [F.col("doc_id"), F.col("row")], out="number").withColumnRenamed("doc_id", "own_id"), "numbers")
    return rows.join(numbers, "row", "left").select(F.col("number").alias("doc_id"), "text"), numbers.select("number", "own_id")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_words`` before and ``n_removed``.

    A word goes if a window of 20 words that covers it also starts earlier, by
    doc_id and place. Windows are judged on the texts as they come. Kept words are
    joined by one space; a null text has none. A document without a doc_id has no
    place in the order: it stays whole, and no other is compared with it. Rows that
    share an id stand one after the other, so the first of equal rows stays whole.
    """
    if not documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        numbered, numbers = _told_apart(documents)
        found = remove_repeats(numbered).withColumnRenamed("doc_id", "number").join(numbers, "number", "left")
        return found.select(F.col("own_id").alias("doc_id"), "text", "n_words", "n_removed")
    ranges = repeated_windows(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
    joined = documents.select("doc_id", "text").join(broadcast_if_small(stored(ranges, "repeats")), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"].to_pylist()):
                words, kept, done = (text.as_py() or "").encode().split(), [], 0
                for span in ranges or ():
                    kept += words[done:span["low"]]
                    done = max(done, span["high"] + WIDTH - 1)
                kept += words[done:]
                texts.append(b" ".join(kept).decode())
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts), pa.array(removed)],
                                             ["doc_id", "text", "n_words", "n_removed"])

    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses as repeats, and a digest of what stays."""
    cleaned = remove_repeats(read_texts(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
