"""Reference queries for the corpus jobs, written in DuckDB SQL and not designed to scale."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

ARCHIVED_PAGES = (_SQL_DIR / "archived_pages.sql").read_text()
NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text()
# DuckDB has no built-in crc32, so this query needs it registered as a UDF on the connection.
UNIGRAM_SCORES = (_SQL_DIR / "unigram_scores.sql").read_text()
