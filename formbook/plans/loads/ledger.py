"""Track the inputs of each published month so that a rerun can detect stale months."""

import json
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from formbook.files import Folder
from formbook.functions.keys import race_month
from formbook.operators.relational import alias_columns

LEDGER_FILE = "ledger.json"


class MonthInput(NamedTuple):
    """Summary of the current pages of one kind in one month: page count, fingerprint and unparsed page count."""

    month: date
    kind: str
    pages: int
    fingerprint: str
    unparsed: int

    @property
    def key(self) -> str:
        """Return the ledger key for this month and page kind."""
        return f"{self.month.isoformat()[:7]} {self.kind}"

    @property
    def entry(self) -> dict:
        """Return the ledger entry to store once the month is published."""
        return {"pages": self.pages, "fingerprint": self.fingerprint}


def fingerprint_months(pages: DataFrame) -> list[MonthInput]:
    """Compute a fingerprint for each month and page kind, sorted by month.

    ``pages`` must have ``kind``, ``race_id``, ``capture_id`` and ``is_parsed``. The 128-bit fingerprint hashes the
    (race, capture) pairs, so it is independent of row order and of when a capture was fetched or delivered.
    The size of the collected result is bounded by the number of calendar months.
    """
    hash_exprs = (
        f"lpad(hex(bit_xor(xxhash64({seed}, race_id, capture_id))), 16, '0')"
        for seed in range(2)
    )
    aggregates = alias_columns(
        pages="count(*)",
        fingerprint=" || ".join(hash_exprs),
        unparsed="count_if(NOT is_parsed)",
    )
    return sorted(
        MonthInput(*row)
        for row in pages.groupBy(race_month(), "kind").agg(*aggregates).collect()
    )


class Ledger:
    """Checkpoint file in ``folder`` that records which pages the datasets' published files were built from.

    Attributes:
        handled_through: High-water mark, the latest day processed by any run. None before the first checkpoint.

    Raises:
        ValueError: If the folder contains a ledger for a different set of datasets.
    """

    def __init__(self, folder: Folder, datasets: Iterable[str]):
        self._folder = folder
        self._datasets = sorted(datasets)
        self._months: dict[str, dict] = {}
        self.handled_through: date | None = None
        if LEDGER_FILE in folder.names():
            state = json.loads(folder.read_text(LEDGER_FILE))
            if state["datasets"] != self._datasets:
                raise ValueError(
                    f"{folder.path} holds a run of {state['datasets']}, not of {self._datasets}"
                )
            self._months = state["months"]
            watermark = state["handled_through"]
            self.handled_through = watermark and date.fromisoformat(watermark)
        else:
            self._write()

    def is_current(self, month: MonthInput) -> bool:
        """Return whether the month's published files were built from exactly these pages."""
        return self._months.get(month.key) == month.entry

    def record(self, months: Iterable[MonthInput], handled_through: date) -> None:
        """Mark the months as published, update the high-water mark and persist the ledger."""
        self._months |= {month.key: month.entry for month in months}
        self.handled_through = handled_through
        self._write()

    def _write(self) -> None:
        state = {
            "datasets": self._datasets,
            "handled_through": self.handled_through,
            "months": self._months,
        }
        self._folder.write_text(
            LEDGER_FILE, json.dumps(state, default=str, indent=1, sort_keys=True)
        )
