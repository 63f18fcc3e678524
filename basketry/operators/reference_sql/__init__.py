"""DuckDB statements that state what each exact query returns.

They run over views named ``order_lines``, ``customers`` and ``products`` and
serve as an independent check of the Spark jobs. Every statement is prefixed
with the shared ``clean_lines`` and ``purchase_lines`` definitions.
"""

from __future__ import annotations

import re
from importlib import resources

def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names of the statements shipped with the package."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``, shared definitions included.

    A ``@@fragment@@`` placeholder in a statement is replaced by the text of
    ``_fragment.sql``, so shared CTE chains are written once.
    """
    prelude = (
        "WITH clean_lines AS (\n" + _read("_clean_lines") + "\n),\n"
        "purchase_lines AS (SELECT * FROM clean_lines WHERE NOT is_return)"
    )
    body = _read(name)
    while True:
        frags = sorted(set(re.findall(r"@@(\w+)@@", body)))
        if not frags:
            break
        for frag in frags:
            body = body.replace("@@" + frag + "@@", _read("_" + frag))
    return prelude + "\n" + body
