"""DuckDB statements of what the queries return, used to test the Spark jobs.

Each query's statement is a ``.sql`` file beside the operator module that computes
it.  Statements over the message archive use the relations of the shared decode
(``records``, ``decoded``, ``readings``, ``events``, ``window_summary``,
``batch_summary`` ...) defined in ``functions/decoded_messages.sql``; :func:`compose`
puts that ``WITH`` list in front of them.  Tables are read as views named after
them (``chair_messages``, ``posture_history``, ``notification_log``,
``calibration_readings``).
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
DECODE_SQL = (_HERE / "functions" / "decoded_messages.sql").read_text()
_ARCHIVE_RELATIONS = re.compile(
    r"\b(records|decoded|readings|events|window_counts|window_summary|batch_summary|batch_counts|batch_alerts|catalogue)\b"
)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(statement: str) -> str:
    """A complete DuckDB statement: the shared decode in front when the statement needs it."""
    body = _strip_comments(statement)
    if not _ARCHIVE_RELATIONS.search(body):
        return body
    prefix = _strip_comments(DECODE_SQL)
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"


def load_dir(folder: Path) -> dict[str, str]:
    return {p.stem: compose(p.read_text()) for p in sorted(folder.glob("*.sql"))}


STATEMENTS: dict[str, str] = load_dir(_HERE / "operators")
