"""Load DuckDB reference queries that define each job's result independently of its Spark implementation."""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_TERMS_PATH = Path(__file__).with_name("shared_terms.sql")


def load_equivalent_sql(job: Callable) -> str | None:
    """Return ``<job name>.sql`` from the job's directory, prefixed with the shared definitions, or None if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return f"{SHARED_TERMS_PATH.read_text('utf-8')}\nSELECT * FROM (\n{path.read_text('utf-8')})"
