"""Access the input tables as Python rows, Parquet files and DuckDB views."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from formbook.plans.equivalent_sql import SHARED_TERMS_PATH
from formbook.sources.tables import SCHEMAS, table_path


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


class Tables:
    """Lazily loads the tables in a data directory; ``tables["venues"]`` returns a list of dicts."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._rows = {}

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self._rows:
            self._rows[name] = pq.read_table(
                table_path(self.data_dir, name)
            ).to_pylist()
        return self._rows[name]

    def query(self, sql: str) -> list[dict]:
        """Run DuckDB SQL over the tables."""
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(self.data_dir, name)}'"
                )
            rows = conn.execute(sql).fetchall()
            return [
                dict(zip((column[0] for column in conn.description), row))
                for row in rows
            ]

    def term(self, name: str) -> list[dict]:
        """Return the rows of a CTE shared by the jobs' SQL, such as ``starts``."""
        return self.query(
            f"{SHARED_TERMS_PATH.read_text('utf-8')} SELECT * FROM {name}"
        )


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the schema of input table ``name``. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pq.read_schema(table_path(get_sample_dir("sf0.001"), name))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> Tables:
    """Write all input tables to ``data_dir``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(Path(table_path(str(data_dir), name)), name, tables.get(name, []))
    return Tables(str(data_dir))
