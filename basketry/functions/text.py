"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a text: every Unicode white-space
# character (tab, no-break space, ideographic space, ...) plus the ASCII
# information separators 0x1C to 0x1F, which Python's str.strip also removes.
_OUTER_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"
# A character after which a new run of letters starts: anything but a letter
# or a space (spaces already start a word for initcap).
_RUN_BREAK = r"([^\p{L} ])"


def strip_unicode_space(col: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(col, F.lit(_OUTER_SPACE), F.lit(""))


def title_case_runs(col: Column) -> Column:
    """Title-case every run of letters: first letter in title case, the rest lower.

    ``initcap`` only starts a new word after a space, so a space is inserted
    after every other non-letter, ``initcap`` is applied, and the inserted
    spaces are removed again. ``E-READERS`` becomes ``E-Readers`` and
    ``3d printing`` becomes ``3D Printing``. All three steps are native,
    code-generated expressions. Null stays null.
    """
    marked = F.regexp_replace(col, F.lit(_RUN_BREAK), F.lit("$1 "))
    return F.regexp_replace(F.initcap(marked), F.lit(_RUN_BREAK + " "), F.lit("$1"))


def standardize_text(col: Column) -> Column:
    """Strip outer Unicode white space, then title-case each run of letters."""
    return title_case_runs(strip_unicode_space(col))
