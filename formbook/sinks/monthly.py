"""Parquet tables partitioned by month, with join-based batch upserts."""

import json
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.files import Folder
from formbook.session import run_concurrently
from formbook.sinks.tables import rebalance_by_partition

_MONTH_COLUMN = "key_month"
_MANIFEST_FILE = "contents.json"


class MonthlyTables:
    """One or more tables that share ``keys`` and are updated atomically. Concurrent writers are not supported.

    ``month`` derives the partition from the key. A merge joins incoming rows with only the affected partitions and
    rewrites those as ``<batch>/<table>/key_month=<month>``. A single rename commits them along with a manifest that
    also locates the unchanged partitions, so a failed merge has no effect and reads are plain scans. Folders that
    the latest manifest does not reference are no longer read and can be removed by a retention policy.

    A batch replaces a key's rows in every table, unless the existing rows have a greater ``version``. Only the first
    table is checked, so it must have a row for each key that a batch replaces; the other tables may have none.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[str],
        keys: Sequence[str],
        month: Column,
        version: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._tables = list(tables)
        self.keys = list(keys)
        self._month = month
        self._version = list(version)

    def _contents(self) -> dict:
        """Return the latest manifest: the ``batch`` ID, table ``schemas`` and per-table ``months``-to-batch mapping."""
        if batches := list(filter(str.isdigit, self._folder.names())):
            return json.loads(self._folder.read_text(f"{batches[-1]}/{_MANIFEST_FILE}"))
        return {
            "batch": -1,
            "schemas": {},
            "months": {name: {} for name in self._tables},
        }

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if none has been committed."""
        return self._contents()["batch"] + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id < self.next_batch_id()

    def _scan(
        self, manifest: dict, name: str, months: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{batch_dir}/{name}/{_MONTH_COLUMN}={month}"
            for month, batch_dir in manifest["months"][name].items()
            if months is None or month in months
        ]
        return self._spark.read.schema(manifest["schemas"][name]).parquet(*paths)

    def _months_of(self, df: DataFrame) -> set[str]:
        return set(df.agg(F.collect_set(self._month.cast("string"))).first()[0])

    def _merged(
        self, existing: Sequence[DataFrame], incoming: Sequence[DataFrame]
    ) -> list[DataFrame]:
        upsert_keys = (
            incoming[0]
            .select(*self.keys, F.struct(*self._version).alias("offered"))
            .distinct()
        )
        if self._version:
            existing_versions = (
                existing[0]
                .select(*self.keys, F.struct(*self._version).alias("held"))
                .distinct()
            )
            upsert_keys = upsert_keys.join(existing_versions, self.keys, "left").where(
                "held IS NULL OR offered >= held"
            )
        return [
            old_df.join(upsert_keys, self.keys, "left_anti").unionByName(
                new_df.join(upsert_keys, self.keys, "left_semi")
            )
            for old_df, new_df in zip(existing, incoming)
        ]

    def merge(self, batch_id: int, *tables: DataFrame) -> None:
        """Upsert one batch, skipping it if already committed. Inputs follow table order and are read more than once."""
        manifest = self._contents()
        if batch_id <= manifest["batch"]:
            return
        schemas = {
            name: table.schema.toNullable().toDDL()
            for name, table in zip(self._tables, tables, strict=True)
        }
        batch_dir = f"{batch_id:012d}"
        affected_months = self._months_of(tables[0])
        if not affected_months.isdisjoint(manifest["months"][self._tables[0]]):
            tables = self._merged(
                [self._scan(manifest, name, affected_months) for name in self._tables],
                tables,
            )

        def write_partitions(
            name: str, df: DataFrame, table_dir: str
        ) -> dict[str, str]:
            rebalanced_df = rebalance_by_partition(
                df.withColumn(_MONTH_COLUMN, self._month), _MONTH_COLUMN
            )
            rebalanced_df.write.partitionBy(_MONTH_COLUMN).parquet(
                f"{self._folder.path}/{table_dir}"
            )
            written_months = [
                entry.partition("=")[2]
                for entry in self._folder.names(table_dir)
                if entry.startswith(_MONTH_COLUMN)
            ]
            unchanged = {
                month: prev_batch
                for month, prev_batch in manifest["months"][name].items()
                if month not in affected_months
            }
            return unchanged | dict.fromkeys(written_months, batch_dir)

        with self._folder.staging() as staging:
            writes = (
                partial(write_partitions, name, df, f"{staging}/{batch_dir}/{name}")
                for name, df in zip(schemas, tables)
            )
            months = dict(zip(schemas, run_concurrently(self._spark, *writes)))
            manifest_json = json.dumps(
                {"batch": batch_id, "schemas": schemas, "months": months}
            )
            self._folder.write_text(
                f"{staging}/{batch_dir}/{_MANIFEST_FILE}", manifest_json
            )
            self._folder.publish({f"{staging}/{batch_dir}": batch_dir})

    def snapshot(
        self, *names: str, months: Collection | None = None
    ) -> list[DataFrame]:
        """Read the named tables as of the same batch, optionally limited to ``months``.

        Raises:
            FileNotFoundError: If no batch has been committed.
        """
        manifest = self._contents()
        if not manifest["schemas"]:
            raise FileNotFoundError(f"nothing has been merged into {self._folder.path}")
        return [
            self._scan(
                manifest, name, None if months is None else set(map(str, months))
            )
            for name in names
        ]

    def read(
        self, name: str | None = None, months: Collection | None = None
    ) -> DataFrame:
        """Read one table (the first by default), optionally limited to ``months``."""
        return self.snapshot(name or self._tables[0], months=months)[0]

    def lookup(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the first table's rows that match ``keys_df``, or None if no batch has been committed.

        Only matching partitions are read. ``keys_df`` holds one or more key columns, including the month's source column.
        """
        if not self.has_batch(0):
            return None
        return self.read(months=self._months_of(keys_df)).join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        )
