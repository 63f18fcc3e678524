"""Near-duplicate documents by MinHash signatures in an LSH forest.

Each tree of the forest sorts all documents by another part of their
signatures. Similar documents share long prefixes and so stand close together,
whatever the size of their neighbourhood: where many documents are alike, the
order goes on by later hashes. Neighbours become candidates, and full shingle
sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import broadcast_if_small, discard, read_texts, release_shuffles, stored
from basketry.llm.words import hash_words, mix, text_chunks

HASHES = 128
TREES, DEPTH = 16, 16  # trees start at every eighth hash and go sixteen deep
TREES_AT_ONCE = 8  # whose sorted copies of the signatures are on disk at a time
SHIFTS = (4, 2, 6, 1, 3, 5, 7)  # by which later passes move the start of all trees
NEIGHBOURS, FAR_NEIGHBOURS = 12, 48  # looked at in the first pass, and between groups in later ones
LEAST_PREFIX = 2
PERCENT = 80
LIKELY = 0.64  # share of equal hashes from which a pair is checked; over four standard errors below 0.8
PARITY_BYTES = 128
_MULTIPLIERS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, one text after the other, and where each set starts and ends.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    hashes, bounds = hash_words(data, offsets, lower=True)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    shingles = hashes.copy()
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
    for k in range(1, words):
        more = np.flatnonzero(place + k < np.repeat(counts, counts))
        shingles[more] = mix(shingles[more] * np.uint64(3) + hashes[more + k])
    full = (place + words <= np.repeat(counts, counts)) | ((place == 0) & (np.repeat(counts, counts) < words))
    shingles, owner = shingles[full], owner[full]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set, a ``signature`` of one byte per MinHash, and ``parity``.

    Each bit of ``parity`` tells whether an odd number of the shingles fall on it.
    Two such bitmaps differ in no more bits than the sets in shingles, which rules
    out pairs for certain.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                shingles, bounds = shingle_sets(data, offsets, words)
                sizes = np.diff(bounds)
                there, starts = sizes > 0, bounds[:-1][sizes > 0]
                signed, digests = np.zeros((len(sizes), HASHES), np.uint8), np.zeros((len(sizes), 2), np.uint64)
                bits = PARITY_BYTES * 8
                falls = np.repeat(np.arange(len(sizes)), sizes) * bits + (shingles % np.uint64(bits)).astype(np.int64)
                odd = np.bincount(falls, minlength=len(sizes) * bits).reshape(-1, bits) & 1
                parity = np.packbits(odd.astype(bool), axis=1)
                if len(shingles):
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k, multiplier in enumerate(_MULTIPLIERS):
                        lowest = np.minimum.reduceat((short ^ (multiplier >> np.uint32(3))) * multiplier, starts)
                        signed[there, k] = (mix(lowest.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
                    digests[there, 0] = np.add.reduceat(shingles, starts)
                    digests[there, 1] = np.add.reduceat(mix(shingles), starts)
                columns = [batch["doc_id"].slice(first, last - first), pa.array(sizes.astype(np.int64)),
                           pa.array([d.tobytes() for d in digests], pa.binary()), pa.array([s.tobytes() for s in signed], pa.binary()),
                           pa.array([p.tobytes() for p in parity], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature", "parity"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, digest binary, signature binary, parity binary")


def forest_neighbours(signed: DataFrame, nearest: bool, neighbours: int = NEIGHBOURS, shift: int = 0, percent: int = PERCENT) -> DataFrame:
    """The pairs of ``tree_neighbours`` of all trees, written; some trees at a time, as each sorts a copy of all signatures."""
    found = []
    for first in range(0, TREES, TREES_AT_ONCE):
        found.append(stored(tree_neighbours(signed, range(first, first + TREES_AT_ONCE), nearest, neighbours, shift, percent), "neighbours"))
        release_shuffles(signed.sparkSession)
    pairs = stored(reduce(DataFrame.union, found).groupBy("a", "b").agg(F.max("alike").alias("alike")), "neighbours")
    discard(*found)
    return pairs


def tree_neighbours(signed: DataFrame, numbers: Iterable[int], nearest: bool, neighbours: int, shift: int, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents of different ``group`` that stand close together in some tree and are likely similar.

    Pairs whose parities show a similarity below ``percent`` are left out.
    ``alike`` is the share of equal hashes. With ``nearest``, a tree gives each
    document only the most alike of the ``neighbours`` before it. Another ``shift``
    (below 8) sorts by other hashes first.
    """
    trees = F.array(*(F.struct(F.lit(t).alias("tree"), F.substring(F.concat("signature", "signature"), HASHES // TREES * t + shift + 1, DEPTH).alias("path")) for t in numbers))
    sorted_rows = signed.select("doc_id", "n_shingles", "group", "signature", "parity", F.inline(trees))
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = sorted_rows.repartitionByRange(parts, "tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, groups, paths = (np.zeros(0, np.int64) for _ in range(4))
        signs, parities = np.zeros((0, HASHES), np.uint8), np.zeros((0, PARITY_BYTES // 8), np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            old = len(ids)
            ids = np.concatenate([ids, batch["doc_id"].to_numpy()])
            sizes = np.concatenate([sizes, batch["n_shingles"].to_numpy()])
            groups = np.concatenate([groups, batch["group"].to_numpy()])
            parities = np.concatenate([parities, np.frombuffer(b"".join(batch["parity"].to_pylist()), np.uint64).reshape(-1, PARITY_BYTES // 8)])
            signs = np.concatenate([signs, np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)])
            prefix = np.frombuffer(b"".join(p[:LEAST_PREFIX] for p in batch["path"].to_pylist()), ">u2").astype(np.int64)
            paths = np.concatenate([paths, batch["tree"].to_numpy().astype(np.int64) << 16 | prefix])
            found = []
            for back in range(1, min(neighbours, len(ids) - 1) + 1):
                at = np.arange(max(old, back), len(ids))
                at = at[(paths[at] == paths[at - back]) & (groups[at] != groups[at - back])]
                differing = np.maximum(np.bitwise_count(parities[at] ^ parities[at - back]).sum(axis=1, dtype=np.int64), np.abs(sizes[at] - sizes[at - back]))
                at = at[differing * (100 + percent) <= (sizes[at] + sizes[at - back]) * (100 - percent)]
                alike = (signs[at] == signs[at - back]).mean(axis=1)
                near = alike >= LIKELY
                found.append((ids[at[near]], ids[at[near] - back], alike[near]))
            if found:
                one, two, alike = (np.concatenate(c) for c in zip(*found))
                if nearest:
                    order = np.lexsort((two, -alike, one))
                    order = order[np.append(True, np.diff(one[order]) != 0)[:len(order)]]
                    one, two, alike = one[order], two[order], alike[order]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two)), pa.array(alike)], ["a", "b", "alike"])
            ids, sizes, groups, paths, signs, parities = (c[-neighbours:] for c in (ids, sizes, groups, paths, signs, parities))

    pairs = sorted_rows.select("doc_id", "n_shingles", "group", "signature", "parity", "tree", "path").mapInArrow(compare, "a long, b long, alike double")
    return pairs.groupBy("a", "b").agg(F.max("alike").alias("alike"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links (``a``, ``b``).

    Every round each node takes the smallest label around it, then the label of
    that label, which halves the distance to go. The table of each round is written,
    so a lost executor costs no more than the current one, and replaces the last.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "next").distinct()
    both = stored(both, "links")
    labels, moved = both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")), True
    labels = table = stored(labels, "labels")
    while moved:
        around = both.join(labels.toDF("next", "near"), "next").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(around, "node").select("node", F.least("component", "near").alias("lower"), "component")
        jump = labels.toDF("lower", "jump")
        following = lower.join(jump, "lower").select("node", F.least("lower", "jump").alias("component"), (F.least("lower", "jump") < F.col("component")).alias("moved"))
        following = stored(following, "labels")
        moved = not following.where("moved").isEmpty()
        discard(table)
        labels, table = following.select("node", "component"), following
    discard(both)
    return labels


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of word shingles have a Jaccard
    similarity of at least ``percent``. A component's id is the smallest doc_id in
    it. Words are runs of other than white space, with A to Z lower-cased. Empty and
    null texts have no shingles and are linked with nothing. Documents with equal
    sets count as one while candidates are sought, so copies cost little. A
    document without a doc_id belongs to the component of an equal set, else to none.
    """
    signed = stored(signatures(documents, words), "signatures")
    same = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest").agg(F.min(F.struct("doc_id", "signature", "parity")).alias("first"))
    same = stored(same.select("n_shingles", "digest", "first.*"), "distinct")
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                shingles, bounds = shingle_sets(data, offsets, words)
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), sets], ["doc_id", "shingles"])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough, written."""
        pairs = stored(pairs, "pairs")
        needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
        texts = documents.select("doc_id", "text").join(broadcast_if_small(needed), "doc_id", "left_semi")
        sets = stored(texts.mapInArrow(collect, "doc_id long, shingles array<long>"), "sets")
        checked = pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
        common, sizes = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
        checked = checked.select("a", "b", common.alias("common"), sizes.alias("sizes")).where(f"100 * common >= {percent} * (sizes - common)").select("a", "b")
        similar = stored(checked, "links")
        discard(pairs, needed, sets)
        release_shuffles(documents.sparkSession)
        return similar

    # The nearest neighbours join most groups; after that, only pairs between groups can add anything.
    # Crowded groups hide some of these in one order, so others follow: always all of them, as more documents may need more.
    near = forest_neighbours(same.withColumn("group", F.col("doc_id")), nearest=True, percent=percent)
    best = near.groupBy("b").agg(F.max(F.struct("alike", (-F.col("a")).alias("a"))).alias("best"))
    groups = connected_components(linked(best.select((-F.col("best.a")).alias("a"), "b"))).toDF("doc_id", "group")
    discard(near)
    for shift in SHIFTS:
        grouped = stored(same.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id")), "grouped")
        near = forest_neighbours(grouped, nearest=False, neighbours=FAR_NEIGHBOURS, shift=shift, percent=percent)
        similar = linked(near.select("a", "b"))
        # Two groups need one link, however many their members have.
        member = grouped.select("doc_id", "group")
        between = similar.join(member.toDF("a", "one"), "a").join(member.toDF("b", "two"), "b")
        between = stored(between.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct(), "between")
        if not between.isEmpty():
            merged = connected_components(between).toDF("group", "into")
            groups = stored(member.join(merged, "group", "left").select("doc_id", F.coalesce("into", "group").alias("group")), "groups")
        discard(grouped, near, similar, between)

    classes = same.join(groups, "doc_id", "left").select("n_shingles", "digest", F.coalesce("group", "doc_id").alias("group"))
    found = signed.select("doc_id", "n_shingles", "digest").join(classes, ["n_shingles", "digest"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents on two-word shingles; the first document of each is kept."""
    found = near_duplicates(read_texts(spark, data_dir, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
