"""Licence notices and licence identifiers in texts.

An Aho-Corasick automaton finds every notice phrase and identifier tag in one
pass over a text. The expression after a tag, such as ``MIT OR (Apache-2.0 AND
BSD-3-Clause)``, goes through a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_texts
from basketry.llm.words import NOT_ALNUM

#: Phrases (as lower-case words) whose places are counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that give a label but no place.
OTHER_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAG_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
PERMISSIVE = ("mit", "apache-", "bsd-", "isc", "cc0-", "cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4", "unlicense", "zlib", "0bsd", "bsl-")
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, permissive boolean")

_TO_WORDS = bytes(32 if NOT_ALNUM[i] else i + 32 if 65 <= i <= 90 else i for i in range(256))
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def parse_expression(text: str) -> tuple[list[str], bool] | None:
    """Identifiers of a lower-case licence expression, and whether it allows permissive use.

    ``or`` needs one permissive side, ``and`` both; ``with`` binds closest and
    an exception keeps what its licence allows. Parsing stops where the text no
    longer continues an expression. Without a complete expression: None.
    """
    values, operators, names, operand_next = [], [], [], True

    def reduce(until: int) -> None:
        while operators and PRECEDENCE.get(operators[-1], 0) >= until:
            right, left, operator = values.pop(), values.pop(), operators.pop()
            values.append(left if operator == "with" else left and right if operator == "and" else left or right)

    for token in TOKEN.findall(text):
        if operand_next:
            if token == "(":
                operators.append(token)
            elif token == ")" or token in PRECEDENCE:
                return None
            else:
                if not (operators and operators[-1] == "with"):
                    names.append(token)
                values.append(token.startswith(PERMISSIVE))
                operand_next = False
        elif token == ")" and "(" in operators:
            reduce(1)
            operators.pop()
        elif token in PRECEDENCE:
            reduce(PRECEDENCE[token])
            operators.append(token)
            operand_next = True
        else:
            break
    if operand_next or "(" in operators:
        return None
    reduce(1)
    return names, values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *OTHER_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """Word count, number, first and last place of base phrases, base labels, all labels, score, permissive."""
    raw = text.encode("utf-8", "replace")
    words = raw.translate(_TO_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, labels, tagged = [], set(), False
    at = word = 0
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            tagged = True
            continue
        labels.add(BASE_PHRASES.get(phrase) or OTHER_PHRASES[phrase])
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            word, at = (word + line.count(" ", at, start), start) if start >= at else (word - line.count(" ", start, at), start)
            places.append((word, BASE_PHRASES[phrase]))
    parsed = [p for m in TAG_EXPRESSION.finditer(raw.translate(_LOWER)) if (p := parse_expression(m[1].decode("latin-1")))] if tagged else []
    labels.update(name for names, _ in parsed for name in names)
    score = 1.0 if parsed else 1 - 0.5 ** (len(places) + len(labels))
    starts = [place for place, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), score,
            all(allowed for _, allowed in parsed) if parsed else None)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with its licence notices.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with A
    to Z lower-cased. ``n_base`` counts the places of the base phrases,
    ``first_word`` and ``last_word`` are the smallest and largest of them, as word
    numbers from 0. ``labels`` also has those of other phrases and the identifiers
    after licence tags. ``score`` grows with the evidence and is 1 for a valid
    tag. ``permissive`` is null without a tag. A null text counts as empty: no
    words, no places, empty labels, score 0.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        names = [field.split()[0] for field in RESULT.split(", ")]
        for batch in batches:
            rows = [(i, *scan_text(text or "", automaton)) for i, text in zip(batch["doc_id"], batch["text"])]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    # As text, since pandas rounds large whole numbers in a column with a null.
    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(scan, RESULT.replace("doc_id long", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_texts(spark, data_dir, "documents"))
