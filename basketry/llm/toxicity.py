"""A small convolutional classifier for toxic texts.

Words are hashed twice into a table of embeddings, so that two words are the
same to the model only if both hashes agree. Filters of several widths run over
the text, and the largest answer of each goes into a logistic output. The first
embedding dimension starts from how much more often a word stands in toxic texts,
counted over all labelled texts; training then adjusts everything on a bounded
sample. All other labelled texts set the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import broadcast_if_small, read_texts, stored
from basketry.llm.words import NOT_ALNUM, hash_words, text_chunks

BUCKETS = 1 << 18
DIMENSIONS, FILTERS, WIDTHS = 6, 4, (1, 2, 3)
TRAINING_DOCUMENTS = 4000  # at most half of them toxic
CALIBRATION_SHARE = 4  # about every fourth labelled document is never trained on, so that small tables can set thresholds too
BINS = 256  # per unit of the logit, in which texts are counted to set thresholds
EPOCHS, BATCH, RATE = 12, 32, 0.02
PADDING = 2 * BUCKETS


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows per word, with padding after each text, and where each text starts."""
    hashes, words = hash_words(data, offsets, NOT_ALNUM, lower=True)
    gap = max(WIDTHS)
    rows = np.full((2, len(hashes) + gap * (len(words) - 1)), PADDING, np.int32)
    at = np.arange(len(hashes)) + gap * np.repeat(np.arange(len(words) - 1), np.diff(words))
    rows[0, at] = hashes & np.uint64(BUCKETS - 1)
    rows[1, at] = (hashes >> np.uint64(40)) & np.uint64(BUCKETS - 1)
    rows[1, at] += BUCKETS
    return rows, words[:-1] + gap * np.arange(len(words) - 1)


@dataclass
class ToxicityModel:
    """Weights of the classifier, and the score from which a text of a language counts as toxic."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    shift: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def features(self, rows: np.ndarray, starts: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest answer of every filter per text, and where it stands if ``places``."""
        x = self.embeddings[rows[0]] + self.embeddings[rows[1]]
        found, at = [], []
        for filters in self.filters:
            answers = sum(x[k:len(x) - len(filters) + 1 + k] @ part for k, part in enumerate(filters))
            best = np.maximum.reduceat(answers, starts)
            found.append(best)
            if places:
                ends = [*starts[1:], len(answers)]
                at.append(np.array([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, ends)]))
        return np.concatenate(found, axis=1) + self.biases, np.concatenate(at, axis=1) if places else None

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.maximum(self.features(rows, starts)[0], 0) @ self.output + self.shift[0]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(evidence: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on texts given as bucket rows. ``evidence`` starts the first embedding dimension."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.05, (PADDING + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:-1, 0], embeddings[-1] = evidence, 0
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] += 1
    n = FILTERS * len(WIDTHS)
    model = ToxicityModel(embeddings, filters, np.full(n, -1, np.float32), np.full(n, 1 / n, np.float32), np.full(1, -1, np.float32))
    dense = [*filters, model.biases, model.output, model.shift]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    scale = np.full(PADDING + 1, 1e-6, np.float32)  # of past gradients, per embedding
    step = 0
    for _ in range(EPOCHS if len(set(toxic.tolist())) == 2 else 0):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            rows = np.concatenate([texts[i] for i in some], axis=1)
            starts = np.cumsum([0, *(texts[i].shape[1] for i in some[:-1])])
            raw, places = model.features(rows, starts, places=True)
            active = np.maximum(raw, 0)
            error = ((sigmoid(active @ model.output + model.shift[0]) - toxic[some]) / len(some)).astype(np.float32)
            back = error[:, None] * model.output * (raw > 0)
            gradients, touched, pushes = [], [], []
            for w, f in enumerate(filters):
                part, where = back[:, w * FILTERS:(w + 1) * FILTERS], places[:, w * FILTERS:(w + 1) * FILTERS]
                gradient = np.empty_like(f)
                for k in range(len(f)):
                    pair = rows[:, where + k]
                    x = embeddings[pair[0]] + embeddings[pair[1]]
                    gradient[k] = np.einsum("nf,nfd->df", part, x)
                    push = part[..., None] * f[k].T
                    touched.extend(pair.reshape(2, -1))
                    pushes.extend([push.reshape(-1, DIMENSIONS)] * 2)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), error @ active, error.sum(keepdims=True)]
            step += 1
            for p, g, (m, v) in zip(dense, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
            unique, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(unique), DIMENSIONS), np.float32)
            np.add.at(total, inverse, np.concatenate(pushes))
            total[unique == PADDING] = 0
            scale[unique] += (total * total).sum(axis=1)
            embeddings[unique] -= RATE * total / np.sqrt(scale[unique])[:, None]
    return model


def word_evidence(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How much more often than expected words stand in toxic texts, from the numbers of texts that have them."""
    seen = clean + toxic
    return np.clip((toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1) / 4, -1, 2)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The middle between neighbouring scores that gives the best F1; 0 without toxic texts."""
    order = np.argsort(-scores, kind="stable")
    hits, taken = np.cumsum((weights * toxic)[order]), np.cumsum(weights[order])
    if not len(order) or hits[-1] == 0:
        return 0.0
    f1 = 2 * hits / (taken + hits[-1])
    ranked = scores[order]
    f1[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores can't be parted
    best = int(f1.argmax())
    return float(ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit a model on ``documents`` (doc_id, text, lang) with ``labels`` (doc_id, toxic 0 or 1).

    Only labels for which ``usable`` holds are read. Word statistics cover all of
    them; the network itself is fitted on at most ``TRAINING_DOCUMENTS``. All others
    set the thresholds, each scored as if its own words had not been counted. Score
    0.5 is the best threshold over all languages, and ``thresholds`` has one for
    each language with toxic texts among them. Null labels are left out. Without
    texts of both kinds, all scores stay low.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & (F.lit(True) if usable is None else usable))
    rank = F.xxhash64("doc_id")
    texts = documents.select("doc_id", "text", "lang").join(broadcast_if_small(labels.select("doc_id", "toxic")), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, PADDING + 1), np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_chunks(batch["text"]):
                rows, starts = word_buckets(data, offsets)
                owner = np.repeat(np.arange(last - first), np.diff(np.append(starts, rows.shape[1])))
                there = np.unique(np.concatenate([owner * (PADDING + 1) + r for r in rows]))
                for kind in (0, 1):
                    of = toxic[first + there // (PADDING + 1)] == kind
                    totals[kind] += np.bincount(there[of] % (PADDING + 1), minlength=PADDING + 1)
        some = np.flatnonzero(totals.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[0, some]), pa.array(totals[1, some])], ["bucket", "clean", "toxic"])

    counted = texts.select("toxic", "text").mapInArrow(count, "bucket long, clean long, toxic long")
    counted = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    clean, toxic = np.zeros((2, PADDING + 1))
    clean[counted["bucket"]], toxic[counted["bucket"]] = counted["clean"], counted["toxic"]
    share = toxic[PADDING] / max(1, toxic[PADDING] + clean[PADDING])
    evidence = word_evidence(clean[:-1], toxic[:-1], share)
    unseen = word_evidence(np.maximum(clean[:-1] - 1, 0), toxic[:-1], share), word_evidence(clean[:-1], np.maximum(toxic[:-1] - 1, 0), share)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                rows, starts = word_buckets(data, offsets)
                parts = [r.tobytes() for r in np.split(rows, starts[1:], axis=1)]
                some = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([some["toxic"], pa.array(parts, pa.binary())], ["toxic", "rows"])

    trainable = labels.where(F.pmod(rank, F.lit(CALIBRATION_SHARE)) > 0)
    chosen = [trainable.where(F.col("toxic") == kind).orderBy(rank, "doc_id").limit(TRAINING_DOCUMENTS // 2).select("doc_id") for kind in (0, 1)]
    chosen = stored(chosen[0].union(chosen[1]).distinct(), "training")
    sample = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("toxic", "text").mapInArrow(hashed, "toxic int, rows binary").toArrow()
    order = pc.sort_indices(sample, [("toxic", "ascending"), ("rows", "ascending")]).to_numpy()
    words = [np.frombuffer(r.as_buffer(), np.int32).reshape(2, -1) for r in sample["rows"]]
    model = fit(evidence, [words[i] for i in order], sample["toxic"].to_numpy()[order])

    judges = []
    for other in unseen:
        embeddings = model.embeddings.copy()
        embeddings[:-1, 0] += other - evidence
        judges.append(replace(model, embeddings=embeddings))
    shared = documents.sparkSession.sparkContext.broadcast(judges)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in (0, 1):
                some = batch.filter(pc.equal(batch["toxic"], kind))
                if len(some):
                    logits = [shared.value[kind].logits(*word_buckets(data, offsets)) for _, _, data, offsets in text_chunks(some["text"])]
                    bins = np.floor(np.concatenate(logits) * BINS).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([some["lang"], some["toxic"], pa.array(bins)], ["lang", "toxic", "bin"])

    judged = texts.join(F.broadcast(chosen), "doc_id", "left_anti").select("lang", "toxic", "text").mapInArrow(judge, "lang string, toxic int, bin long")
    judged = judged.groupBy("lang", "toxic", "bin").agg(F.count("*").alias("n")).toPandas()
    logits, kind, lang, n = judged["bin"].to_numpy(float) / BINS, judged["toxic"].to_numpy(), judged["lang"].to_numpy(), judged["n"].to_numpy(float)
    weights = n * np.where(kind == 1, share / max(1, n[kind == 1].sum()), (1 - share) / max(1, n[kind == 0].sum()))
    middle = best_threshold(logits, kind, weights)
    model.shift -= middle
    for name in {name for name, k in zip(lang, kind) if k == 1 and name is not None}:
        of = lang == name
        model.thresholds[name] = float(sigmoid(best_threshold(logits[of], kind[of], weights[of]) - middle))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to documents; only the text counts. A null text is scored like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sigmoid(shared.value.logits(*word_buckets(data, offsets))) for _, _, data, offsets in text_chunks(batch["text"])]
            scored = pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scored], [*batch.schema.names, "score"])

    schema = documents.drop("score").schema.add("score", "double")
    return documents.drop("score").mapInArrow(score, schema)


def is_toxic(model: ToxicityModel) -> Column:
    """Whether a scored document reaches the threshold of its language; 0.5 for a language without one."""
    limit = F.lit(0.5)
    for lang, threshold in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return F.col("score") >= limit


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them."""
    documents = read_texts(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(documents, read_texts(spark, data_dir, "labels"), ~held_out)
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
