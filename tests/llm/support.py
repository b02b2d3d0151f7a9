"""Synthetic corpora with edge-case rows, and a helper for running small jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from formbook.session import run_concurrently

Document = tuple[int | None, str | None]
SYLLABLES = "ka ri to mu se no la vi do pe".split()
# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = [
    "row",
    "col",
    "copies",
    "text_key",
    "score",
    "size",
    "count",
    "kept",
    "fingerprint",
    "_position",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text of synthetic words with a heavily skewed frequency distribution."""
    ranks = (20_000 ** np.random.default_rng(seed).uniform(size=n_words)).astype(int)
    return " ".join(
        "".join(SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "Ärger\N{NO-BREAK SPACE}İ 梦 \N{FACE WITH MONOCLE}\0"),
    (9005, generate_text(9005, 40_000)),
    (9006, "x" * 20_000),
    *[(9007, generate_text(9007, 80))] * 3,
    (None, generate_text(9007, 80)),
    (-(2**63), "one"),
    (2**63 - 1, "TWO words"),
]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Document], **columns: Sequence[str | None]
) -> DataFrame:
    """Create a documents DataFrame that includes ``CLASHING_COLUMNS`` and any extra string ``columns``."""
    columns = (
        {"text": [text for _, text in rows]}
        | dict.fromkeys(CLASHING_COLUMNS, ["clash"] * len(rows))
        | columns
    )
    string_arrays = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64())}
            | string_arrays
        )
    )


def texts_by_id(rows: Iterable[Document]) -> dict[int, bytes]:
    """Return texts keyed and sorted by ID, as bytes so that whitespace and case handling is ASCII-only."""
    return dict(
        sorted(
            (doc_id, (text or "").encode())
            for doc_id, text in rows
            if doc_id is not None
        )
    )


def collect_all(
    spark: SparkSession, **jobs: Callable[[], DataFrame]
) -> dict[str, list[Row]]:
    """Run small jobs concurrently and return the collected rows keyed by job name."""
    return dict(
        zip(
            jobs,
            run_concurrently(
                spark, *(lambda job=job: job().collect() for job in jobs.values())
            ),
        )
    )


def index_by_doc_id(rows: list[Row]) -> dict[int, Row]:
    """Index rows by ``doc_id``, which must be unique."""
    indexed = {row.doc_id: row for row in rows}
    assert len(indexed) == len(rows)
    return indexed
