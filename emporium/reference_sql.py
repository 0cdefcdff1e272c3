"""Reference SQL of the queries, for tests against an independent engine (DuckDB).

Each ``<query>.sql`` file beside the query modules in ``emporium/plans`` states in plain SQL what
that query returns, over views named after the raw tables. A file may refer to the shared grains
(``order_lines``, ``order_rollup``, ``fact_order_items``, ``dim_product`` and the Q1 answer
``revenue_by_state_month``) by name; ``ORACLE_SQL`` holds each query with the grains it uses
added as common table expressions, so every entry runs on its own.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS = Path(__file__).parent / "plans"

# Shared grains, in dependency order.
_GRAINS = ("order_lines", "order_rollup", "fact_order_items", "dim_product", "revenue_by_state_month")


def _body(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", text) is not None


def _needed(text: str, sources: dict[str, str]) -> list[str]:
    need: set[str] = set()
    frontier = [g for g in _GRAINS if _uses(text, g)]
    while frontier:
        g = frontier.pop()
        if g in need:
            continue
        need.add(g)
        frontier += [d for d in _GRAINS if d != g and _uses(sources[g], d)]
    return [g for g in _GRAINS if g in need]


def compose(name: str, sources: dict[str, str]) -> str:
    """The query ``name`` with the shared grains it refers to prepended as CTEs."""
    body = sources[name]
    grains = [g for g in _needed(body, sources) if g != name]
    if not grains:
        return body
    ctes = ",\n".join(f"{g} AS (\n{sources[g]}\n)" for g in grains)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def load(*folders: Path) -> dict[str, str]:
    """The SQL of every ``<query>.sql`` file in ``folders``, with the shared grains it uses."""
    grains = {name: _body((_PLANS / f"{name}.sql").read_text(encoding="utf-8")) for name in _GRAINS}
    own = {path.stem: _body(path.read_text(encoding="utf-8")) for folder in folders for path in sorted(folder.glob("*.sql"))}
    return {name: compose(name, grains | own) for name in own}


ORACLE_SQL: dict[str, str] = load(_PLANS)
