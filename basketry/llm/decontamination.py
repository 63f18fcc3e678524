"""Benchmark passages in documents, found with DataFrame functions only.

A document is examined through windows as long as a benchmark item. They start at
a shingle of such items and hold enough of them, in any order, to be similar; a
window that starts elsewhere loses nothing by starting at its next such shingle.
Windows and items get 64-bit SimHash fingerprints. These are cut into more blocks
than bits may differ, so two fingerprints within the radius agree in some block
and meet in an equality join. The weighted similarity of the shingles then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import broadcast_if_small, let, read_texts, stored

WORDS = 5
SIMILARITY = 0.8
RADIUS = 20  # differing bits; texts of similarity 0.8 differ in about 10 of 64
_CUTS = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def weighted_shingles(words: Column, width: Column) -> Column:
    """Hashes of all shingles; the second, third, ... time a shingle occurs it has another hash, so repeats carry weight."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.array_join(F.slice(words, i, width), " ")))
    return let(hashes, lambda known: F.transform(known, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(known, 1, i), lambda g: g == h)))))


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseOR(majority(bit)))


def _block(bits: Column, k: int) -> Column:
    return F.shiftrightunsigned(bits, _CUTS[k]).bitwiseAND(F.lit((1 << (_CUTS[k + 1] - _CUTS[k])) - 1))


def _blocks(bits: Column) -> Column:
    return F.array(*(F.struct(F.lit(k).alias("block"), _block(bits, k).alias("value")) for k in range(RADIUS + 1)))


def _shared(window: Column, item: Column) -> Column:
    """Fewest shingles that a window and an item of these sizes share if similar; 0 for a window of unknown size."""
    return F.when(window > 0, F.ceil(4 * (window + item) / 9)).otherwise(F.ceil(4 * item / 5)).cast("int")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``first_word``, ``similarity``.

    Texts are compared as lower-case words; punctuation doesn't count. A passage
    counts from a weighted Jaccard similarity of 0.8 on five-word shingles; items
    with fewer words are compared as a whole. One row per document and item: the
    most similar passage, the first of equals. Null and empty texts match nothing.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.select("item_id", "words", F.size("words").alias("length"), F.least(F.size("words"), F.lit(WORDS)).alias("width"))
    shingles = items.select("length", "width", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("length") - F.col("width") + 1), lambda i: F.array_join(F.slice("words", i, F.col("width")), " "))).alias("shingle"))
    shingles = shingles.select(F.xxhash64("shingle").alias("hash"), "length", "width").distinct()

    split = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    found = []
    for width in sorted(row[0] for row in items.select("width").distinct().collect()):
        places = split.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
        following = [F.get("words", F.col("at") + k) for k in range(1, width)]
        places = places.where(F.col("at") <= F.size("words") - width).select("doc_id", "at", F.xxhash64(F.concat_ws(" ", "word", *following)).alias("hash"))
        found.append(places.join(broadcast_if_small(shingles.where(F.col("width") == width)), "hash").select("doc_id", "length", "width", "at"))
    if not found:
        return documents.select("doc_id").limit(0).join(benchmark.select("item_id").limit(0)).selectExpr("*", "0 first_word", "0D similarity")
    hits = reduce(DataFrame.union, found).groupBy("doc_id", "length", "width").agg(F.sort_array(F.collect_set("at")).alias("hits"))
    hits = stored(hits.where(F.size("hits") >= _shared(F.lit(0), F.col("length") - F.col("width") + 1)), "hits")
    hits = broadcast_if_small(hits.withColumnRenamed("doc_id", "_doc"))
    near = split.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")))
    own = F.least(F.size("words"), F.col("length")) - F.col("width") + 1
    least = _shared(own, F.col("length") - F.col("width") + 1)
    full = F.filter("hits", lambda at, i: F.get("hits", i + least - 1) < at + own)
    starts = F.array_distinct(F.transform(full, lambda at: F.greatest(F.lit(0), F.least(at, F.size("words") - F.col("length")))))
    found = near.select("doc_id", "length", "width", "words", F.explode(starts).alias("first_word"))
    found = found.withColumn("words", F.slice("words", F.col("first_word") + 1, F.col("length")))

    def printed(table: DataFrame) -> DataFrame:
        both = let(weighted_shingles(F.col("words"), F.col("width")), lambda h: F.struct(h.alias("hashes"), simhash(h).alias("bits")))
        return table.select("*", F.inline(F.array(both))).drop("words")

    windows = printed(found.distinct())
    windows = windows.select("*", F.inline(_blocks(F.col("bits"))))
    known = printed(items).select("item_id", "length", F.col("hashes").alias("item_hashes"), F.col("bits").alias("item_bits"))
    known = known.select("*", F.inline(_blocks(F.col("item_bits"))))
    apart = F.col("bits").bitwiseXOR(F.col("item_bits"))
    first_block = F.coalesce(*(F.when(_block(apart, k) == 0, k) for k in range(RADIUS + 1)))
    near = windows.join(broadcast_if_small(known), ["length", "block", "value"]).where((F.bit_count(apart) <= RADIUS) & (F.col("block") == first_block))
    similarity = F.size(F.array_intersect("hashes", "item_hashes")) / F.size(F.array_union("hashes", "item_hashes"))
    near = near.select("doc_id", "item_id", "first_word", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    best = near.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return find_leaks(read_texts(spark, data_dir, "documents"), read_texts(spark, data_dir, "benchmark"))
