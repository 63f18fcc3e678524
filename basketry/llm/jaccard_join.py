"""Exact Jaccard join of documents on word n-grams, with prefix filters under several token orders.

Under any order of all tokens, two sets that are similar enough share a token
among the first few of each; if the prefixes are longer by k, they share k more.
One order gives many candidates wherever a common passage happens to come first.
So a pair must pass under several orders before full sets are compared:

* by hash: rules out every document whose leading tokens are mostly its own, and
  so nearly all that share only a passage with others;
* rarest first, counted over the documents left: gives the candidates;
* by hash from the other end, with the first: checked for each candidate.

No similar pair is lost, whatever the orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.near_duplicates import connected_components, shingle_sets
from basketry.llm.tables import broadcast_if_small, read_texts, stored
from basketry.llm.words import mix, text_chunks


def prefix_length(n, percent: int):
    """Tokens of which a set of ``n`` shares at least one with every similar set, in any order; works on arrays and columns."""
    return n - (F.ceil(n * percent / 100) if isinstance(n, Column) else -(-n * percent // 100)) + 1


def _slices(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Lists of ``lengths`` values from ``starts`` on."""
    ends = np.append(0, np.cumsum(lengths))
    places = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[places].view(np.int64)))


def token_sets(documents: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """``doc_id``, size ``n``, a digest (``one``, ``two``) and leading tokens by hash (``low``) of every document's set.

    ``low`` holds twice the prefix length less one. With ``whole``, the last as many
    (``high``) and all ``tokens`` follow.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                tokens, bounds = shingle_sets(data, offsets, words)
                sizes, starts = np.diff(bounds), bounds[:-1]
                sums = np.zeros((2, len(tokens) + 1), np.uint64)
                np.cumsum([mix(tokens), mix(tokens + np.uint64(7))], axis=1, out=sums[:, 1:])
                leading = np.minimum(sizes, 2 * prefix_length(sizes, percent) - 1).clip(0)
                columns = [batch["doc_id"].slice(first, last - first), pa.array(sizes), *(pa.array((s[bounds[1:]] - s[starts]).view(np.int64)) for s in sums),
                           _slices(tokens, starts, leading)]
                if whole:
                    columns += [_slices(tokens, bounds[1:] - leading, leading), _slices(tokens, starts, sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "one", "two", "low", "high", "tokens"][:len(columns)])

    lists = "low array<long>, high array<long>, tokens array<long>" if whole else "low array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, f"doc_id long, n long, one long, two long, {lists}")


def _worth_comparing(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough of their leading tokens with any others."""
    tokens = sets.select("node", F.explode("low").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1").select("token")
    counts = tokens.join(shared, "token").groupBy("node").agg(F.count("*").alias("shared"))
    smallest = F.ceil(F.col("n") * percent / 100)  # of all sets that could be similar
    return sets.join(counts, "node").where(F.col("shared") >= prefix_length(smallest, percent)).drop("low", "shared")


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``token``, ``node``, ``n`` and ``place`` of the tokens in each set's prefix, rarest first; tokens of one set alone are only counted."""
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = tokens.join(frequent, "token").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("ranked"))
    alone = F.col("n") - F.size("ranked")
    prefix = F.slice("ranked", F.lit(1), F.greatest(F.lit(0), prefix_length(F.col("n"), percent) - alone).cast("int"))
    return ranked.select("node", "n", alone.alias("alone"), F.posexplode(prefix).alias("at", "item")).select(
        F.col("item.token"), "node", "n", (F.col("alone") + F.col("at") + 1).alias("place"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that share enough leading tokens in both hash orders and whose full sets are similar."""
    def beside(table: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            table = table.join(sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
        return table

    common = lambda c: F.size(F.array_intersect(f"a_{c}", f"b_{c}"))
    needed = prefix_length(F.least("a_n", "b_n"), percent)
    likely = beside(pairs, "n", "low", "high").where((common("low") >= needed) & (common("high") >= needed)).select("a", "b")
    both = common("tokens")
    return beside(stored(likely, "likely"), "n", "tokens").where(100 * both >= percent * (F.col("a_n") + F.col("b_n") - both)).select("a", "b")


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of the documents.

    Two documents are linked if their sets of word n-grams have a Jaccard similarity
    of at least ``percent``; ``component_id`` is the smallest doc_id that links lead
    to. Words are runs of other than white space, A to Z lower-cased; a text with
    fewer words than an n-gram has its whole sequence as one. Empty and null texts
    are linked with nothing. Equal sets count as one while others are sought, so
    copies cost little. Rows may repeat an id or have none; a group in which no
    row has one gets a null ``component_id``.
    """
    rows = stored(token_sets(documents, words, percent, whole=False), "sets")
    same = rows.where("n > 0").groupBy("n", "one", "two").agg(F.min("doc_id").alias("doc_id"), F.first("low").alias("low"))
    same = stored(same.withColumn("node", F.monotonically_increasing_id()), "distinct")
    near = stored(_worth_comparing(same, percent), "near")

    ids = near.select(F.col("doc_id").alias("wanted")).distinct()
    texts = documents.select("doc_id", "text").join(broadcast_if_small(stored(ids, "wanted")), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    whole = token_sets(texts, words, percent, whole=True).drop("doc_id", "n").dropDuplicates(["one", "two"])
    sets = stored(near.join(whole, ["one", "two"]).select("node", "n", "low", "high", "tokens"), "whole")
    prefixes = stored(_rare_prefixes(sets, percent), "prefixes")

    # Most similar sets are like the one that has their common tokens earliest: an original has fewest tokens of its own.
    of_like_size = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    first = prefixes.groupBy("token").agg(F.min(F.struct("place", "node", "n")).alias("first"))
    met = prefixes.join(first, "token").where((F.col("first.node") != F.col("node")) & of_like_size(F.col("n"), F.col("first.n")))
    best = met.groupBy("node", "first.node").agg(F.count("*").alias("times")).toDF("b", "a", "times").groupBy("b").agg(F.max(F.struct("times", "a")).alias("best"))
    links = stored(_similar(best.select("best.a", "b"), sets, percent), "links")
    groups = connected_components(links)

    # Then every pair between the groups that these links leave.
    grouped = prefixes.join(groups.toDF("node", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    grouped = stored(grouped, "grouped")
    a, b = grouped.alias("a"), grouped.alias("b")
    overlap = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent))
    possible = 1 + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.group") != F.col("b.group"))
                   & of_like_size(F.col("a.n"), F.col("b.n")) & (possible >= overlap))
    pairs = stored(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), "pairs")
    more = stored(_similar(pairs, sets, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = same.select("n", "one", "two", "node", "doc_id").join(groups.toDF("node", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    named = named.join(named.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").select("n", "one", "two", "component_id")
    found = rows.select("doc_id", "n", "one", "two").join(named, ["n", "one", "two"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 0.9 alike."""
    return jaccard_components(read_texts(spark, data_dir, "documents"), words=3, percent=90)
