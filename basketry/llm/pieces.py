"""Encoding texts as SentencePiece ids, and decoding them, in array arithmetic.

Texts are cut at spaces, since no piece goes on after a space that follows
other characters. Words of equal length advance together: hashes of all their
substrings are looked up among the sorted hashes of the pieces, and maxima over
whole columns choose the pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_texts
from basketry.llm.words import mix

WORD = re.compile(r" +[^ ]*|[^ ]+")
CACHED_WORDS = 500_000
CELLS = 1 << 20  # substrings looked up at a time
LONG_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash(text: str) -> np.uint64:
    value = np.uint64(0)
    with np.errstate(over="ignore"):
        for c in text:
            value = value * _BASE + np.uint64(ord(c) + 1)
    return value


@dataclass
class Pieces:
    """A vocabulary: sorted piece hashes with ids and scores, and the bytes that each id stands for."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    merges: bool  # pieces come from successive merges, else from a unigram model
    bytes_of: list[bytes]
    byte_ids: list[int]
    unknown: int

    def __post_init__(self):
        self.likely = np.zeros(1 << 20, bool)  # by the first 20 bits of a hash: whether any piece has them
        self.likely[self.keys >> np.uint64(44)] = True

    @classmethod
    def build(cls, pieces: list[tuple[str, float]], first_id: int = 0, merges: bool = False,
              bytes_of: list[bytes] | None = None, byte_ids: list[int] | None = None, unknown: int = 0) -> Pieces:
        """From texts (with plain spaces) and scores; ids count from ``first_id``."""
        keys = np.array([_hash(text) for text, _ in pieces], np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], order.astype(np.int32) + first_id, np.array([s for _, s in pieces])[order],
                   max(len(text) for text, _ in pieces), merges,
                   bytes_of or [b""] * first_id + [text.encode() for text, _ in pieces], byte_ids or [], unknown)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if plain != list(range(plain[0], size)):
            raise ValueError("control and byte pieces must come before all others")
        texts = [model.id_to_piece(i).replace("▁", " ") for i in plain]
        scores = [model.get_score(i) for i in plain]
        coded = {int(model.id_to_piece(i)[3:5], 16): i for i in range(plain[0]) if model.is_byte(i)}
        of = [b""] * plain[0] + [t.encode() for t in texts]
        for byte, i in coded.items():
            of[i] = bytes([byte])
        merges = all(float(s).is_integer() for s in scores)  # a merge order, not log-probabilities
        return cls.build(list(zip(texts, scores)), plain[0], merges, of, [coded[b] for b in range(256)] if coded else [], model.unk_id())


def _look_up(points: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of all substrings of equal-length words, by word, start and length less 1; -1 and -inf where none is a piece."""
    n, size = points.shape
    longest = min(size, pieces.longest)
    ids, scores = np.full((n, size, longest), -1, np.int32), np.full((n, size, longest), -np.inf, np.float32)
    hashes = np.zeros((n, size), np.uint64)
    for k in range(longest):
        hashes = hashes[:, :size - k] * _BASE + points[:, k:]
        word, start = np.nonzero(pieces.likely[hashes >> np.uint64(44)])
        some = hashes[word, start]
        at = np.minimum(np.searchsorted(pieces.keys, some), len(pieces.keys) - 1)
        found = pieces.keys[at] == some
        word, start, at = word[found], start[found], at[found]
        ids[word, start, k], scores[word, start, k] = pieces.ids[at], pieces.scores[at]
    return ids, scores


def _viterbi(ids: np.ndarray, scores: np.ndarray) -> list[list[int]]:
    """Pieces with the largest sum of scores; a character without a piece costs more than any piece and is -1 minus its place."""
    n, size, longest = scores.shape
    scores[:, :, 0] = np.where(ids[:, :, 0] < 0, min(0.0, scores[ids >= 0].min(initial=0)) - 10, scores[:, :, 0])
    best, back = np.full((n, size + 1), -np.inf), np.zeros((n, size + 1), np.intp)
    best[:, 0] = 0
    for end in range(1, size + 1):
        lengths = np.arange(1, min(end, longest) + 1)
        sums = best[:, end - lengths] + scores[:, end - lengths, lengths - 1]
        back[:, end] = sums.argmax(axis=1) + 1
        best[:, end] = sums.max(axis=1)
    out = []
    for row in range(n):
        end, chosen = size, []
        while end:
            length = back[row, end]
            end -= length
            chosen.append(int(ids[row, end, length - 1]) if ids[row, end, length - 1] >= 0 else -1 - int(end))
        out.append(chosen[::-1])
    return out


def _merge(ids: np.ndarray, scores: np.ndarray) -> list[list[int]]:
    """Pieces left by merging the best-scored neighbours, leftmost first, until no two neighbours form a piece."""
    n, size, longest = scores.shape
    out: list = [None] * n
    rows, cuts = np.arange(n), np.tile(np.arange(size + 1), (n, 1))
    while len(rows):
        lengths = cuts[:, 2:] - cuts[:, :-2]
        pairs = np.where(lengths <= longest, scores[rows[:, None], cuts[:, :-2], np.minimum(lengths, longest) - 1], -np.inf)
        best = pairs.argmax(axis=1) if pairs.shape[1] else np.zeros(len(rows), np.intp)
        merged = pairs[np.arange(len(rows)), best] > -np.inf if pairs.shape[1] else np.zeros(len(rows), bool)
        done = ~merged
        chosen = ids[rows[done, None], cuts[done, :-1], np.diff(cuts[done]) - 1]
        chosen = np.where(chosen < 0, -1 - cuts[done, :-1], chosen)
        for row, pieces in zip(rows[done].tolist(), chosen.tolist()):
            out[row] = pieces
        keep = np.arange(cuts.shape[1]) != best[merged, None] + 1
        rows, cuts = rows[merged], cuts[merged][keep].reshape(int(merged.sum()), cuts.shape[1] - 1)
    return out


def _parts(word: str, pieces: Pieces) -> list[str]:
    """Cut a very long word wherever no piece reaches across, which changes nothing in the result."""
    ids, _ = _look_up(np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)[None] + np.uint64(1), pieces)
    reach = np.arange(len(word)) + np.where(ids[0] >= 0, np.arange(1, ids.shape[2] + 1), 1).max(axis=1)
    ends = np.flatnonzero(np.maximum.accumulate(reach) == np.arange(1, len(word) + 1)) + 1
    return [word[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def encode_words(words: list[str], pieces: Pieces) -> dict[str, list[int]]:
    """Ids of each distinct word. Characters without a piece become byte pieces, or the unknown id if there are none."""
    out: dict[str, list[int]] = {}
    by_length: dict[int, list[str]] = {}
    split = {}
    for word in words:
        parts = [word] if len(word) <= LONG_WORD else split.setdefault(word, _parts(word, pieces))
        for part in parts:
            by_length.setdefault(len(part), []).append(part)
    choose = _merge if pieces.merges else _viterbi
    for size, group in by_length.items():
        step = max(1, CELLS // (size * min(size, pieces.longest)))
        for at in range(0, len(group), step):
            some = group[at:at + step]
            points = np.frombuffer("".join(some).encode("utf-32-le"), "<u4").reshape(-1, size).astype(np.uint64) + np.uint64(1)
            for word, ids in zip(some, choose(*_look_up(points, pieces))):
                if min(ids) < 0:
                    ids = [j for i in ids for j in ([i] if i >= 0 else [pieces.byte_ids[b] for b in word[-1 - i].encode()] if pieces.byte_ids else [pieces.unknown])]
                out[word] = ids
    for word, parts in split.items():
        out[word] = [i for part in parts for i in out[part]]
    return out


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of a list of ids; the space put before every text is taken off."""
    return b"".join([pieces.bytes_of[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, the ``pieces`` of the text, their number, and whether they decode to exactly the same text.

    A null or empty text has no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, known = shared.value, {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at:at + 1000]
                texts = [text or "" for text in some["text"]]
                words = [WORD.findall(f" {text}") if text else [] for text in texts]
                if len(known) > CACHED_WORDS:
                    known.clear()
                # As bytes, since a task keeps many words and lists of numbers are far larger.
                known.update((w, np.array(i, np.int32).tobytes()) for w, i in encode_words(list({w for ws in words for w in ws if w not in known}), model).items())
                ids = [np.frombuffer(b"".join([known[w] for w in ws]), np.int32) for ws in words]
                yield pd.DataFrame({
                    "doc_id": some["doc_id"], "n_pieces": [len(i) for i in ids],
                    "exact": [decode(i.tolist(), model) == text for i, text in zip(ids, texts)],
                    "pieces": ids,
                })

    # As text, since pandas rounds large whole numbers in a column with a null.
    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, n_pieces long, exact boolean, pieces array<int>")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding."""
    return encode_documents(read_texts(spark, data_dir, "documents"), Pieces.load(default_model()))
