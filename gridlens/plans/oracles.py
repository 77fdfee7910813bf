"""Independent SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``sql/<name>.sql`` file computes the result of the job of that name from
the raw tables registered as views under their own names. Shared steps live
in ``sql/_<step>.sql`` files holding ``name AS (...)`` definitions; a query
file lists the steps it needs on ``-- with:`` lines.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_for(name: str) -> str:
    """The complete SQL text of query ``name`` with its shared steps as a WITH clause."""
    text = _read(name)
    steps: list[str] = []

    def need(step: str) -> None:
        if step in steps:
            return
        for line in _read(f"_{step}").splitlines():
            if line.startswith("-- with:"):
                for dep in line[len("-- with:"):].split(","):
                    need(dep.strip())
        steps.append(step)

    body = []
    for line in text.splitlines():
        if line.startswith("-- with:"):
            for dep in line[len("-- with:"):].split(","):
                need(dep.strip())
        else:
            body.append(line)
    if not steps:
        return "\n".join(body)
    defs = []
    for step in steps:
        lines = [ln for ln in _read(f"_{step}").splitlines() if not ln.startswith("-- with:")]
        defs.append("\n".join(lines).strip())
    return "WITH " + ",\n".join(defs) + "\n" + "\n".join(body)


def oracle_queries() -> dict[str, str]:
    """Every query that has independent SQL, by name."""
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
