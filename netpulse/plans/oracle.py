"""DuckDB SQL stating what some queries return, over the landed tables as views.

Each statement is a plain description of the result that a second engine can run; the tests
compare the Spark query with it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(name: str, texts: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    """The SQL of ``name`` with ``{other}`` placeholders replaced by that query's SQL."""
    if name in seen:
        raise ValueError(f"SQL references itself: {' -> '.join(seen + (name,))}")
    text = texts[name]
    for ref in set(re.findall(r"\{([a-z][a-z0-9_]*)\}", text)):
        text = text.replace("{" + ref + "}", _expand(ref, texts, seen + (name,)))
    return text


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, one ``<name>.sql`` file each, references expanded."""
    if not SQL_DIR.is_dir():
        return {}
    texts = {f.stem: f.read_text() for f in sorted(SQL_DIR.glob("*.sql"))}
    return {name: _expand(name, texts) for name in texts}
