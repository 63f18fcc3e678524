"""Personal data and credentials in texts, found with DataFrame functions only.

Patterns with exact checks find e-mail addresses, IP addresses, card and phone
numbers. Credentials have no fixed form, so every long token with a digit is a
candidate, as is any value assigned to a name like password or token, and boosted
trees judge its form and surroundings. They are fitted on the counts of
each combination of features over all documents, a table of bounded size. For
want of labels they learn from candidates that a strict rule recognises.

Texts are searched part by part, cut where no match can reach across, so the work
for a text grows with its length and not with the square of its matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import let, read_texts

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Patterns by kind. A match starts at the start of its run of characters or where the last match ended, which keeps long runs cheap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]
#: Long tokens, and shorter ones after an assignment.
TOKEN = r"""(?:\G|(?<![A-Za-z0-9_+/-]))(?:[A-Za-z0-9_+/-]{10,}+|(?<=[=:]\s{0,8}["']?)[A-Za-z0-9_+/-]{4,}+)"""
ASSIGNED = r"""[=:]\s*["']?$"""
CREDENTIAL_WORD = r"(?i)(?:pass|pwd|secret|token|key|auth|credential)"
#: Ends of texts that assign the next token to a credential; no other assignment stands between.
CREDENTIAL_NAME = CREDENTIAL_WORD + r"""[^=:,;\n]*+[=:]\s*["']?$"""
PASSWORD_NAME = r"""(?i)(?:passw|passphrase|pwd|secret)[^=:,;\s]*+\s*[=:]\s*["']?$"""
KNOWN_KEY = r"^(?:AKIA[0-9A-Z]{16}$|gh[pousr]_|xox[abp]-|eyJ)"
BEFORE = 64  # characters before a token that are looked at for the name it is assigned to
#: A part of a text, cut after white space that no match and no assignment can span. Text without such a place stays whole.
PART = r"""(?s).{2000}.*?(?:[^\s0-9().=:"'+-]\s|[^\s=:"']\n)|.+"""
BLOCK = 64  # spans that are replaced together
NEAR = 24  # characters before a token in which a credential word counts without an assignment
ROUNDS, DEPTH, RATE = 20, 3, 0.3
PRECISION = 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """Whether a match passes the check of its kind."""
    if kind == "ip":
        return match.rlike(rf"^0*{_BYTE}(?:\.0*{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _parts(text: Column) -> Column:
    """Parts of a text as (start, text, before), with the characters before each."""
    empty = F.expr("cast(array() as array<struct<start:int,text:string,before:string>>)")

    def place(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        start = F.coalesce(last["start"] + F.length(last["text"]), F.lit(0))
        before = F.coalesce(F.right(last["text"], F.lit(BEFORE)), F.lit(""))
        return F.concat(done, F.array(F.struct(start.alias("start"), part.alias("text"), before.alias("before"))))

    return F.aggregate(F.regexp_extract_all(text, F.lit(PART), F.lit(0)), empty, place)


def _matches(part: Column, pattern: str) -> Column:
    """Matches of a pattern in a part as (start, end, match, before), in characters of the part. ``before`` may reach into earlier matches."""
    text = part["text"]
    empty = F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)")

    def place(done: Column, pair: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        start = F.coalesce(last["end"], F.lit(0)) + F.length(pair["gap"])
        before = F.concat(F.coalesce(last["before"], part["before"]), F.coalesce(last["match"], F.lit("")), pair["gap"])
        span = F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"),
                        F.right(before, F.lit(BEFORE)).alias("before"))
        return F.concat(done, F.array(span))

    def places(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(found, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
        return F.when(F.size(found) > 0, F.aggregate(pairs, empty, place)).otherwise(empty)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places)


def _spans(part: Column, kind: str) -> Column:
    """Checked matches of one kind as (start, kind, end)."""
    checked = F.filter(_matches(part, PATTERNS[kind]), lambda m: _holds(kind, m["match"]))
    return F.transform(checked, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _features(token: Column) -> dict[str, Column]:
    match, size = token["match"], F.length(token["match"])
    return {
        "length": F.when(size < 16, 0).when(size < 20, 1).when(size < 32, 2).when(size < 64, 3).otherwise(4),
        "digits": F.ceil(4 * F.length(_digits(match)) / size).cast("int"),
        "case": F.when(match.rlike("[a-z]"), 1).otherwise(0) + F.when(match.rlike("[A-Z]"), 2).otherwise(0),
        "hex": match.rlike("^[0-9a-fA-F]+$").cast("int"),
        "assigned": token["before"].rlike(ASSIGNED).cast("int"),
        "credential": F.when(token["before"].rlike(PASSWORD_NAME), 3).when(token["before"].rlike(CREDENTIAL_NAME), 2)
                       .when(F.right(token["before"], F.lit(NEAR)).rlike(CREDENTIAL_WORD), 1).otherwise(0),
    }


@dataclass
class Trees:
    """Boosted trees over small whole-number features, and the score from which a candidate is redacted."""

    trees: list
    threshold: float

    def score(self, features: dict[str, Column]) -> Column:
        def value(node: float | tuple) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, cut, low, high = node
            return F.when(features[name] <= cut, value(low)).otherwise(value(high))

        return sum((value(tree) for tree in self.trees), F.lit(0.0))


def _grow(rows: list[tuple[Row, float, float]], names: list[str], depth: int) -> float | tuple:
    """A regression tree on rows of (features, gradient, curvature)."""
    def gain(part: list) -> float:
        return sum(g for _, g, _ in part) ** 2 / (sum(h for _, _, h in part) + 1)

    best = (gain(rows) + 1e-6, None)
    for name in names if depth else ():
        for cut in sorted({row[name] for row, _, _ in rows})[:-1]:
            low, high = [r for r in rows if r[0][name] <= cut], [r for r in rows if r[0][name] > cut]
            best = max(best, (gain(low) + gain(high), (name, cut, low, high)), key=lambda b: b[0])
    if best[1] is None:
        return RATE * sum(g for _, g, _ in rows) / (sum(h for _, _, h in rows) + 1)
    name, cut, low, high = best[1]
    return name, cut, _grow(low, names, depth - 1), _grow(high, names, depth - 1)


def boost(table: list[Row], names: list[str]) -> Trees:
    """Fit trees on counts: each row has the features, ``n`` candidates and ``hits`` of them recognised.

    The threshold is the lowest at which the share of recognised candidates stays
    at ``PRECISION``; without any, nothing is redacted.
    """
    def answer(node: float | tuple, row: Row) -> float:
        while not isinstance(node, float):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        return node

    table = sorted(table, key=lambda row: [row[name] for name in names])
    trees, scores = [], [0.0] * len(table)
    for _ in range(ROUNDS if table else 0):
        chance = [1 / (1 + math.exp(-s)) for s in scores]
        tree = _grow([(r, r["hits"] - r["n"] * p, r["n"] * p * (1 - p)) for r, p in zip(table, chance)], names, DEPTH)
        tree = float(tree) if not isinstance(tree, tuple) else tree
        trees.append(tree)
        scores = [s + answer(tree, row) for s, row in zip(scores, table)]
    threshold, hits, n = math.inf, 0, 0
    for score in sorted(set(scores), reverse=True):
        same = [row for row, s in zip(table, scores) if s == score]
        hits, n = hits + sum(row["hits"] for row in same), n + sum(row["n"] for row in same)
        if hits and hits >= PRECISION * n:
            threshold = score - 1e-9
    return Trees(trees, threshold)


def _tokens(part: Column) -> Column:
    """Candidates for credentials: long tokens with a digit, and whatever is assigned to a credential's name."""
    return F.filter(_matches(part, TOKEN), lambda t: ((F.length(t["match"]) >= 10) & t["match"].rlike("[0-9]")) | t["before"].rlike(CREDENTIAL_NAME))


def _part_spans(part: Column, trees: Trees) -> Column:
    """All spans of a part as (start, kind, end), in characters of the whole text."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    numbers = F.concat(*(_spans(part, kind) for kind in ("ip", "card", "phone")))
    base = F.concat(F.when(F.contains(part["text"], F.lit("@")), _spans(part, "email")).otherwise(none),
                    F.when(part["text"].rlike("[0-9]"), numbers).otherwise(none))

    def with_secrets(base: Column) -> Column:
        secrets = F.filter(_tokens(part), lambda t: (trees.score(_features(t)) >= trees.threshold) & ~F.exists(
            base, lambda b: (b["start"] < t["end"]) & (b["end"] > t["start"])))
        return F.concat(base, F.transform(secrets, lambda t: F.struct(t["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), t["end"].alias("end"))))

    return F.transform(let(base, with_secrets), lambda s: F.struct(
        (s["start"] + part["start"]).alias("start"), s["kind"].alias("kind"), (s["end"] + part["start"]).alias("end")))


def train_secrets(documents: DataFrame) -> Trees:
    """Fit the trees on the credentials that documents assign to a telling name or that have a known form.

    A value without a digit is only sure after a name like password or secret, as
    keys and tokens are often assigned plain words.
    """
    tokens = documents.select(F.explode(_parts(F.col("text"))).alias("part")).select(F.explode(_tokens(F.col("part"))).alias("token"))
    token = F.col("token")
    named = token["before"].rlike(CREDENTIAL_NAME) & token["match"].rlike("[0-9]")
    sure = named | token["before"].rlike(PASSWORD_NAME) | token["match"].rlike(KNOWN_KEY)
    features = _features(token)
    counted = tokens.select(*(c.alias(name) for name, c in features.items()), sure.cast("long").alias("sure"))
    table = counted.groupBy(*features).agg(F.count("*").alias("n"), F.sum("sure").alias("hits")).collect()
    return boost(table, list(features))


def find_personal_data(documents: DataFrame, trees: Trees) -> DataFrame:
    """Add ``spans`` to documents: (start, kind, end) in characters, end exclusive, by start, then kind.

    ``kind`` is a place in ``KINDS``. Spans of one kind never overlap, those of
    different kinds may, but a secret never overlaps another kind. A null text has
    no spans. An input column ``spans`` is replaced.
    """
    parts = _parts(F.coalesce("text", F.lit("")))
    return documents.withColumn("spans", F.sort_array(F.flatten(F.transform(parts, lambda part: _part_spans(part, trees)))))


def redact(documents: DataFrame) -> DataFrame:
    """Replace each span by its kind in angle brackets, drop ``spans`` and count ``n_chars`` anew."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    text = F.col("text")

    def replace(done: Column, some: Column) -> Column:
        """Go on from ``done`` to the end of some further spans."""
        def step(inner: Column, span: Column, piece: Column) -> Column:
            gap = F.substring(piece, inner["at"] - done["at"] + 1, span["start"] - inner["at"])
            more = F.when(span["start"] >= inner["at"], F.concat(inner["text"], gap, F.get(names, span["kind"]))).otherwise(inner["text"])
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), more.alias("text"))

        piece = F.substring(text, done["at"] + 1, F.array_max(some["end"]) - done["at"])
        start = F.struct(done["at"].alias("at"), F.lit("").alias("text"))
        new = let(piece, lambda piece: F.aggregate(some, start, lambda inner, span: step(inner, span, piece)))
        return let(new, lambda new: F.struct(new["at"].alias("at"), F.concat(done["text"], new["text"]).alias("text")))

    blocks = F.transform(F.sequence(F.lit(1), F.size("spans"), F.lit(BLOCK)), lambda k: F.slice("spans", k, F.lit(BLOCK)))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    clean = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace, rest)
    changed = documents.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text)).drop("spans")
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those found by pattern."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_secrets(documents)).select("doc_id", "spans")
    names = F.array(*map(F.lit, KINDS))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts[:-1], F.sha2(write(base), 256).alias("base_sha256"), write(F.col("spans")).alias("spans"), counts[-1])
