"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is a DuckDB statement over the raw tables registered
as views under their own names (client_data, price_data, oof_scores,
holdout_scores). Shared steps, such as ingesting the raw tables, are written once
in ``sql/_ingest.sql`` and prefixed to the statements that read them. The test
suite compares each query with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE_MARK = "-- uses: ingest"
FROM_MARK = "-- from: "


def _without_comments(body: str) -> str:
    lines = body.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).lstrip()


def statement(name: str) -> str:
    """The DuckDB statement of one query.

    A file starting with ``-- from: <other>`` reads the result of the statement
    ``<other>`` as a table of that name.
    """
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if text.startswith(FROM_MARK):
        first, _, rest = text.partition("\n")
        source = first[len(FROM_MARK):].strip()
        body = _without_comments(rest)
        head = f"WITH {source} AS (\n{statement(source)}\n)"
        if body.upper().startswith("WITH "):
            return head + ",\n" + body[5:]
        return head + "\n" + body
    if text.startswith(PRELUDE_MARK):
        prelude = (SQL_DIR / "_ingest.sql").read_text(encoding="utf-8").rstrip().rstrip(",")
        body = _without_comments(text[len(PRELUDE_MARK):])
        if body.upper().startswith("WITH "):
            body = ",\n" + body[5:]
        else:
            body = "\n" + body
        return prelude + body
    return text


def all_oracles() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
