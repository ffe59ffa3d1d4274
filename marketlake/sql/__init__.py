"""Reference SQL: each query written once more as plain SQL over the raw tables.

These files restate what the Spark jobs compute in a second, independent
form, so tests can run them on a single-process SQL engine (DuckDB) over
the same Parquet files and compare results. They are never used by the
jobs themselves.

Each ``NAME.sql`` is the query ``NAME``. A first-line comment
``-- uses: a, b`` names other files whose results it reads; :func:`compose`
inlines those (recursively) as common table expressions, so every composed
query reads only the raw tables, registered under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Files that are building blocks only, not queries of their own.
BUILDING_BLOCKS = frozenset({"training_cutoff", "zip_points"})


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def _dependencies(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


def compose(name: str) -> str:
    """The query ``name`` as one statement over the raw tables."""
    deps: list[str] = []
    _dependencies(name, deps)
    main = _body(_text(name))
    if not deps:
        return main
    ctes = ",\n".join(f"{dep} AS (\n{_body(_text(dep))}\n)" for dep in deps)
    if main[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{main[5:]}"
    return f"WITH {ctes}\n{main}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, composed, keyed by query name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BUILDING_BLOCKS)
    return {name: compose(name) for name in names}
