"""Conversations rendered as training text that can be read back exactly.

Each turn becomes ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Strings with a control meaning, those of this template and of
other common ones, are escaped where they stand in a text: a backslash goes in
after their first character, one more where there are some already. That is
reversible, and the parser recovers every role and text as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of this template and of others whose tokenizers treat them as commands.
CONTROLS = (START, END, "<|endoftext|>", "<|startoftext|>", "<|user|>", "<|assistant|>", "<|system|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(sorted({re.escape(c[1:]) for c in CONTROLS}, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
SEGMENTS = "conv_id long, segment string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn as template text, and where its text starts and ends in it."""
    head = f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation; raises ValueError for anything the template can't produce."""
    turns, at = [], 0
    while at < len(rendered):
        line, end = rendered.find("\n", at), rendered.find(END + "\n", at)
        if not rendered.startswith(START, at) or line < 0 or end < line:
            raise ValueError(f"no turn starts at character {at}")
        role = rendered[at + len(START):line].replace("%0A", "\n").replace("%25", "%")
        turns.append((unescape(role), unescape(rendered[line + 1:end])))
        at = end + len(END) + 1
    return turns


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render conversations, one row per turn in the order of the turns.

    Input columns: ``conv_id``, ``turn``, ``role``, ``text``. The rows of a
    conversation stay together and in order; their segments joined are its
    training text. ``loss_start`` and ``loss_end`` bound the text to train on
    within the segment, and are null for roles other than ``trained_role``. Null
    texts and roles count as empty. Rows with the same turn number are ordered by
    role, then text, and all are kept. Memory holds a few turns at a time,
    however long a conversation is.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                segment, start, end = render_turn(role, text)
                if parse_turns(segment) != [(role, text)]:
                    raise ValueError(f"a turn of conversation {conv} doesn't survive the template")
                trained = role == trained_role
                rows.append((conv, segment, start if trained else None, end if trained else None))
            out = pd.DataFrame(rows, columns=["conv_id", "segment", "loss_start", "loss_end"])
            yield out.astype({"loss_start": "Int64", "loss_end": "Int64"})

    empty = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    ordered = turns.select("conv_id", "turn", "role", "text").withColumns(empty)
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # As text, since pandas rounds large whole numbers in a column with a null.
    rendered = ordered.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(render, SEGMENTS.replace("conv_id long", "conv_id string"))
    return rendered.withColumn("conv_id", F.col("conv_id").cast("long"))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read rendered conversations back and describe each in one row.

    ``turns_sha256`` covers every role and text, each followed by a line break;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss
    mask. The rows must come as ``format_conversations`` returns them.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None

        def row() -> tuple:
            return state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]

        for batch in batches:
            done = []
            for conv, segment, start, end in batch.itertuples(index=False):
                conv = None if pd.isna(conv) else conv
                if state is None or state[0] != conv:
                    if state:
                        done.append(row())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(segment):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                if not pd.isna(start):
                    loss = unescape(segment[int(start):int(end)])
                    state[3] += len(loss)
                    state[4].update(loss.encode())
                state[5] += len(segment)
            yield pd.DataFrame(done, columns=names)
        if state:
            yield pd.DataFrame([row()], columns=names)

    found = segments.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))
