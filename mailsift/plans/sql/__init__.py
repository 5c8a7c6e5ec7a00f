"""DuckDB reference SQL for the jobs, one file per query, used to test them.

Each ``<query>.sql`` states what the job of the same name returns, over the
input tables registered as views under their names. Files that read the
document store refer to ``parsed_store``: the documents parsed as the jobs
parse them (``parsed_store.sql``), which :func:`oracle_queries` puts in front.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SHARED = {"parsed_store"}


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def oracle_query(name: str) -> str:
    body = _read(name)
    if "parsed_store" in body:
        return f"WITH parsed_store AS ({_read('parsed_store')}) SELECT * FROM ({body})"
    return body


def oracle_queries() -> dict[str, str]:
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED)
    return {n: oracle_query(n) for n in names}
