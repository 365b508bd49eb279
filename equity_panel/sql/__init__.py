"""Reference SQL for the jobs, in DuckDB's dialect, over the landed tables.

Each `<job>.sql` file states what the job of the same name returns, written
as plain SQL over views named after the landed tables (`price_bars`,
`ticker_universe`, ...). A file may begin with a line `-- with: a, b` naming
shared building blocks from `common.sql`; `statement(name)` prepends those
blocks (and the ones they need) as one WITH clause. The tests run the
statements in DuckDB and compare them with the Spark jobs row by row.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_BLOCK = re.compile(r"^-- block: (\w+)(?: needs: ([\w, ]+))?\s*$", re.M)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


@lru_cache(maxsize=None)
def _blocks() -> dict[str, tuple[list[str], str]]:
    text = _read("common")
    out: dict[str, tuple[list[str], str]] = {}
    marks = list(_BLOCK.finditer(text))
    for i, m in enumerate(marks):
        end = marks[i + 1].start() if i + 1 < len(marks) else len(text)
        needs = [n.strip() for n in (m.group(2) or "").split(",") if n.strip()]
        out[m.group(1)] = (needs, text[m.end():end].strip())
    return out


def _ordered(names: list[str]) -> list[str]:
    blocks = _blocks()
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for dep in blocks[n][0]:
            visit(dep)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def names() -> list[str]:
    root = resources.files(__package__)
    return sorted(
        p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql") and p.name != "common.sql"
    )


def statement(name: str) -> str:
    """The full SQL text of `name`, with its shared blocks as a WITH clause."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- with:"):
        return body.strip()
    wanted = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    blocks = _blocks()
    ctes = ",\n".join(f"{n} AS (\n{blocks[n][1]}\n)" for n in _ordered(wanted))
    rest = "\n".join(body.splitlines()[1:]).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
