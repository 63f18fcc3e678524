"""Fill-in-the-middle training texts, cut by rank queries on a wavelet matrix.

Texts are cut at a character, word or line, without decoding them: every byte of
a batch of texts gets a class (inside a character, first of a word, white space,
line break, ...), and a wavelet matrix over the classes counts any of them up to
any byte. Boundary counts are sums of such ranks. Both cuts of all texts are
found together by bisection on these counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_texts
from basketry.llm.words import text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INNER, CHARACTER, WORD, SPACE, LINE = range(5)  # classes of bytes; all but INNER begin a character
BITS = 3
UNITS = {"character": (CHARACTER, WORD, SPACE, LINE), "word": (WORD,), "line": (LINE,)}


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte of some UTF-8 texts: a word begins at a non-space after white space or at the start of a text."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    starts = offsets[:-1]
    before[starts[starts < len(data)]] = True
    return np.select([(data & 0xC0) == 0x80, data == 10, space, before], [INNER, LINE, SPACE, WORD], CHARACTER).astype(np.uint8)


class WaveletMatrix:
    """Counts of any class up to any position: one bit vector per bit of the classes, each sorting the next by its bit."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in reversed(range(BITS)):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, wanted: int, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` positions have the class ``wanted``."""
        starts = np.zeros_like(ends)
        for bit, (packed, before, zeros) in zip(reversed(range(BITS)), self.levels):
            block, rest = np.stack([starts, ends]) >> 6, (np.stack([starts, ends]) & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            starts, ends = zeros + ones if wanted >> bit & 1 else np.stack([starts, ends]) - ones
        return ends - starts


def cut_places(matrix: WaveletMatrix, offsets: np.ndarray, units: np.ndarray, classes: tuple[int, ...]) -> np.ndarray:
    """Byte at which each text's unit number ``units`` begins, its end if it has no more: the last place with as many before it."""
    def count(ends: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, ends) for c in classes)

    low, high = offsets[:-1].copy(), offsets[1:].copy()
    wanted = count(low) + units
    while (low < high).any():
        middle = (low + high + 1) >> 1
        fits = count(middle) <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def fill_in_middle(documents: DataFrame, first: Column, second: Column, spm: Column, plain: Column, unit: str = "character") -> DataFrame:
    """The documents with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` in place of ``text`` and any columns of these names.

    A text of ``n`` units (``character``, ``word``, or ``line`` with the break before
    it) is cut where units ``first % (n + 1)`` and ``second % (n + 1)`` begin. ``psm``
    puts the prefix, then the suffix, then the middle; ``spm`` begins with the
    suffix. A text stays ``plain`` where that column says so, and also if it is
    empty or null or contains one of the markers. Rows are independent: repeated
    ids and rows stay as they are.
    """
    added = ["n", "form", "prefix_chars", "middle_chars", "output"]
    inputs = {"_text": F.coalesce("text", F.lit("")), "_first": first.cast("long"), "_second": second.cast("long"), "_spm": spm, "_plain": plain}
    names = [c for c in documents.columns if c not in (*added, *inputs, "text")]
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (PREFIX, SUFFIX, MIDDLE)]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch["_text"]):
                rows = batch.slice(start, end - start)
                matrix = WaveletMatrix(byte_classes(data, offsets))
                characters = sum(matrix.rank(c, offsets) for c in UNITS["character"])
                counted = characters if unit == "character" else sum(matrix.rank(c, offsets) for c in UNITS[unit])
                n = np.diff(counted)
                ends = [cut_places(matrix, offsets, rows[c].to_numpy() % (n + 1), UNITS[unit]) for c in ("_first", "_second")]
                one, two = np.minimum(*ends), np.maximum(*ends)
                at = np.flatnonzero((data[:-2] == marks[0][0]) & (data[2:] == marks[0][2])) if len(data) > 2 else np.zeros(0, np.int64)
                at = at[np.isin(data[at + 1], [m[1] for m in marks])]
                owner = np.searchsorted(offsets, at, "right") - 1
                plain_rows = (n == 0) | rows["_plain"].to_numpy(zero_copy_only=False)
                plain_rows[owner[at + 3 <= offsets[owner + 1]]] = True
                suffix_first = rows["_spm"].to_numpy(zero_copy_only=False)
                text, out = data.tobytes(), []
                for a, b, c, d, whole, turned in zip(offsets[:-1].tolist(), one.tolist(), two.tolist(), offsets[1:].tolist(), plain_rows.tolist(), suffix_first.tolist()):
                    if whole:
                        out.append(text[a:d])
                        continue
                    prefix, suffix = PREFIX.encode() + text[a:b], SUFFIX.encode() + text[c:d]
                    out.append((suffix + prefix if turned else prefix + suffix) + MIDDLE.encode() + text[b:c])
                lengths = [sum(matrix.rank(c, e) - matrix.rank(c, s) for c in UNITS["character"]) for s, e in ((offsets[:-1], one), (one, two))]
                form = np.where(plain_rows, "plain", np.where(suffix_first, "spm", "psm"))
                columns = [pa.array(n), pa.array(form, pa.string()), *(pa.array(x, mask=plain_rows) for x in lengths), pa.array(out, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in names), *columns], [*names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name in names),
                        "n long, form string, prefix_chars long, middle_chars long, output string"])
    return documents.select(*names, *(c.alias(k) for k, c in inputs.items())).mapInArrow(transform, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a transformed one; its parts contain no markers."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut, form and digests of every document's training text; hashes of its id choose the cuts and the form."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    made = fill_in_middle(documents, first, second, spm=fourth % 100 < 20, plain=third % 100 >= 90)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
