"""Write spreadsheet-compatible CSV files.

Files are UTF-8 with a byte order mark (BOM) and one header record. A field is quoted only if it contains a
comma, a quote or a line break. Strings are never trimmed, nulls and empty strings are both written as empty
fields, dates use ``yyyyMMdd`` and numbers never use scientific notation.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.files import Folder
from formbook.functions import ColumnOrName
from formbook.functions.keys import format_day, meeting_id
from formbook.functions.numbers import plain_decimal
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.windows import with_row_number
from formbook.session import run_concurrently
from formbook.workspace import materialize_with_metrics

BYTE_ORDER_MARK = "\ufeff"
FINAL_SUFFIX = ".csv"
SNAPSHOT_SUFFIX = "_temp.csv"
# Length of the race key prefix that identifies a period, for each supported file granularity.
PERIOD_DIGITS = {"year": 4, "month": 6, "day": 8}
RECORDS_PER_BLOCK = 2_000

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMATTERS = {"date": format_day, "double": plain_decimal}


def _format_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: _FORMATTERS[types[name]](name)
            for name in headers
            if types[name] in _FORMATTERS
        }
    )


def _headers_with_bom(headers: Iterable[str]) -> list[str]:
    """Prepend a BOM to the first header, since Spark does not write one."""
    first, *rest = headers
    return [BYTE_ORDER_MARK + first, *rest]


def append_csv(
    df: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    order: Sequence[ColumnOrName],
) -> bool:
    """Append rows to a folder as new part files and return whether any rows were written.

    Existing files are not modified, so appending the same rows again creates duplicates. Rows are sorted by
    ``order`` across the part files of one append. ``df`` is evaluated more than once, so materialize it first.
    """
    if df.isEmpty():
        return False
    sorted_df = (
        _format_columns(df, headers)
        .orderBy(*order)
        .selectExpr(*headers)
        .toDF(*_headers_with_bom(headers.values()))
    )
    sorted_df.write.mode("append").options(**_CSV_OPTIONS, header=True).csv(folder)
    return True


def encode_csv_fields(fields: Column) -> Column:
    """Encode a struct of scalar values as comma-separated CSV fields."""
    return F.to_csv(fields, _CSV_OPTIONS)


def csv_record(df: DataFrame, columns: Iterable[str]) -> Column:
    """Encode the given columns of ``df`` as one CSV record."""
    types = dict(df.dtypes)
    return encode_csv_fields(
        F.struct(
            *(_FORMATTERS.get(types[name], F.col)(name).alias(name) for name in columns)
        )
    )


def format_period(day: date, file_per: str) -> str:
    """Format the year, month or day containing ``day`` as it appears in file names."""
    return day.isoformat().replace("-", "")[: PERIOD_DIGITS[file_per]]


@dataclass(frozen=True)
class CsvRecords:
    """Formatted, materialized CSV records that can be exported multiple times.

    Attributes:
        table: The ``race_id``, ``row_order`` and ``text`` of each record.
        prefixes: The months that have records, or the days when exporting daily files.
        digits: Length of the race key prefix that identifies a file's period.
        header: Function that returns the column headers for a period's file.
    """

    table: DataFrame
    prefixes: Collection[str]
    digits: int
    header: Callable[[str], Sequence[str]]

    @property
    def periods(self) -> list[str]:
        """Return the sorted periods that have records."""
        return sorted({prefix[: self.digits] for prefix in self.prefixes})

    def finished_by(self, through: date) -> "CsvRecords":
        """Filter to records from months that end on or before ``through``."""
        if through == date.max:
            return self
        cutoff_month = format_period(through + timedelta(days=1), "month")
        complete_prefixes = [
            prefix for prefix in self.prefixes if prefix < cutoff_month
        ]
        return replace(
            self,
            table=self.table.where(F.col("race_id") < cutoff_month),
            prefixes=complete_prefixes,
        )

    def export(
        self,
        folder: str,
        stem: str,
        suffix: str = FINAL_SUFFIX,
        covering: Collection[str] = (),
    ) -> list[str]:
        """Write ``<stem>_<period><suffix>`` for each period that has records, and return the paths.

        Each file is published atomically and replaces any file from a previous run. If a period in
        ``covering`` has an existing file but no longer has records, the file is truncated to its header.

        Records are range-partitioned and the file system concatenates the part files. Where that is unsupported,
        as on an object store, each file is written by a single task from blocks that were sorted in parallel.
        """
        target = Folder(self.table.sparkSession, folder)
        periods = self.periods
        file_names = {
            period: f"{stem}_{period}{suffix}" for period in (*periods, *covering)
        }
        headers = {
            period: ",".join(_headers_with_bom(self.header(period)))
            for period in file_names
        }
        empty_periods = set(covering) - set(periods)
        existing_files = set(target.names() if empty_periods else ())
        for period in empty_periods:
            if file_names[period] in existing_files:
                target.write_text(file_names[period], f"{headers[period]}\n")
        if not periods:
            return []
        partition_lines = (
            self._in_stretches if target.can_concatenate() else self._in_one_task_each
        )
        lines = partition_lines({period: headers[period] for period in periods}).select(
            "period", "text"
        )
        with target.staging() as staging:
            writer = (
                lines.write.mode("append")
                .partitionBy("period")
                .option("maxRecordsPerFile", 0)
            )
            writer.text(f"{target.path}/{staging}", lineSep="\n")
            merges = (
                partial(
                    _merge_part_files,
                    target,
                    f"{staging}/period={period}",
                    file_names[period],
                )
                for period in periods
            )
            run_concurrently(lines.sparkSession, *merges)
        return [f"{target.path}/{file_names[period]}" for period in periods]

    def _with_headers(
        self, lines: DataFrame, key: str, headers: Mapping[str, str]
    ) -> DataFrame:
        """Add a header row for each period. Its other columns are null, so it sorts first."""
        header_map = F.from_json(F.lit(json.dumps(headers)), "map<string, string>")
        header_df = lines.sparkSession.range(0, 1, numPartitions=1).select(
            F.explode(header_map).alias("period", "text")
        )
        return union_all(
            [lines.withColumn("period", F.substring(key, 1, self.digits)), header_df]
        )

    def _in_stretches(self, headers: Mapping[str, str]) -> DataFrame:
        sort_keys = ["period", "race_id", "row_order"]
        lines = self._with_headers(self.table, "race_id", headers)
        return lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "text"
        )

    def _in_one_task_each(self, headers: Mapping[str, str]) -> DataFrame:
        # Records with equal sort keys share a position; their text breaks the tie.
        blocks = (
            with_row_number(
                self.table.withColumn("meeting", meeting_id()),
                ["meeting"],
                ["race_id", "row_order"],
                "position",
            )
            .groupBy(
                "meeting", *alias_columns(block=f"position DIV {RECORDS_PER_BLOCK}")
            )
            .agg(
                *alias_columns(
                    text=r"array_join(sort_array(collect_list(struct(position, text))).text, '\n')"
                )
            )
        )
        partition_id = (
            F.array_position(
                F.split(F.lit(" ".join(headers)), " "), F.col("period")
            ).cast("int")
            - 1
        )
        lines = self._with_headers(blocks, "meeting", headers).repartitionById(
            len(headers), partition_id
        )
        return lines.sortWithinPartitions("period", "meeting", "block")


def _merge_part_files(target: Folder, subfolder: str, name: str) -> None:
    """Concatenate the part files in ``subfolder`` in partition order and publish the result as ``name``."""
    parts = {
        int(part.split("-")[1]): part
        for part in target.names(subfolder)
        if part.startswith("part-")
    }
    target.publish(
        {
            target.concatenate(
                [f"{subfolder}/{parts[index]}" for index in sorted(parts)]
            ): name
        }
    )


def format_records(
    df: DataFrame,
    record: Column,
    header: Callable[[str], Sequence[str]],
    row_order: str,
    file_per: str = "year",
) -> CsvRecords:
    """Evaluate and materialize ``record`` for each row. Exports are sorted by ``race_id``, then ``row_order``."""
    if file_per not in PERIOD_DIGITS:
        raise ValueError(
            f"a file covers one of {list(PERIOD_DIGITS)}, not {file_per!r}"
        )
    digits = PERIOD_DIGITS[file_per]
    prefix = F.substring("race_id", 1, max(digits, PERIOD_DIGITS["month"]))
    records = df.select(
        "race_id", *alias_columns(row_order=F.col(row_order), text=record)
    )
    materialized_df, metrics = materialize_with_metrics(
        records, prefixes=F.collect_set(prefix)
    )
    return CsvRecords(materialized_df, metrics["prefixes"], digits, header)


def export_csv(
    df: DataFrame,
    folder: str,
    stem: str,
    headers: Mapping[str, str],
    row_order: str,
    *,
    suffix: str = FINAL_SUFFIX,
    file_per: str = "year",
) -> list[str]:
    """Export the columns in ``headers`` to one file per non-empty year, month or day; see :meth:`CsvRecords.export`."""
    records = format_records(
        df,
        csv_record(df, headers),
        lambda period: list(headers.values()),
        row_order,
        file_per,
    )
    return records.export(folder, stem, suffix)


def export_snapshot(
    df: DataFrame,
    folder: str,
    stem: str,
    headers: Mapping[str, str],
    row_order: str,
    through: date,
    *,
    file_per: str = "year",
) -> list[str]:
    """Export snapshot files, yearly by default, with the rows from months that end on or before ``through``."""
    complete_months_df = df.where(is_month_complete(through))
    return export_csv(
        complete_months_df,
        folder,
        stem,
        headers,
        row_order,
        suffix=SNAPSHOT_SUFFIX,
        file_per=file_per,
    )


def is_month_complete(through: date, day: ColumnOrName = "race_date") -> Column:
    """Return whether the month containing ``day`` ends on or before ``through``."""
    return F.last_day(day) <= F.lit(through.isoformat()).cast("date")


def year_from_file_name(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the year from the name of an exported file."""
    return F.regexp_extract(file_name, r"_(\d{4})", 1).cast("int")
