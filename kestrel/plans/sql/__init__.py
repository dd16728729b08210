"""Reference SQL for the jobs whose result SQL can state, one file per job,
written for DuckDB over the feeds registered as views under their names.
Tests run each job and its SQL over the same files and compare results."""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
