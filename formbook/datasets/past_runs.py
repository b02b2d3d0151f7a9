"""Parsing and reshaping of a runner's past runs, each of which is a nested table in a race card cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.arrays import evaluate_once
from formbook.functions.keys import race_year
from formbook.operators.elements import TEXT, Find, record
from formbook.operators.relational import alias_columns, top_per_key

# Maps each past-run field to its CSV header suffix.
PAST_RUN_FIELDS = {
    "meeting": "開催",
    "date": "日付",
    "course": "コース条件",
    "finish": "着順",
    "race_name": "レース名",
    "popularity": "人気",
    "race_time": "タイム",
    "last_3f": "上がり3F",
    "pace": "ペース",
    "passing_order": "通過順",
    "winner_margin": "勝馬差",
}
# Separates the run number from the suffix in a CSV header.
RUN_HEADER_PREFIX = "走前_"
# Default ``maxColumns`` limit of Spark's CSV reader.
MAX_COLUMNS = 20_480
MAX_RUN_NUMBERS = MAX_COLUMNS // len(PAST_RUN_FIELDS)
PAST_RUN_TYPE = (
    f"struct<run_no:int,{','.join(f'{name}:string' for name in PAST_RUN_FIELDS)}>"
)

_ROW = Find("tr")
PAST_RUN_TABLE = Find("table", "zensouTable").first(
    record(
        occasion=_ROW.first(Find("ul", "daybaba").first(Find("li").every(TEXT))),
        finish=_ROW.first(Find("p", "cyakuJun").first(TEXT)),
        race_name=_ROW.nth(2, Find("div", "zensoname").first(TEXT)),
        figures=_ROW.nth(3, Find("span").every(TEXT)),
        passing_order=_ROW.nth(5, TEXT),
        winner_margin=_ROW.nth(8, TEXT),
    )
)
# These fields are identified only by position, so a group is parsed only when all its items are present.
_LIST_ITEM_FIELDS = {
    "occasion": ("meeting", "date", "course"),
    "figures": ("popularity", "race_time", "last_3f", "pace"),
}


def _build_past_run_or_null(run_no: Column, fields: dict[str, Column]) -> Column:
    return F.when(
        F.coalesce(*fields.values()).isNotNull(),
        F.struct(*alias_columns(run_no=run_no, **fields)),
    )


def parse_past_run(table: Column, run_no: Column) -> Column:
    """Parse an extracted :data:`PAST_RUN_TABLE` into a past-run struct; null if all its fields are null."""
    list_fields = {}
    for group, names in _LIST_ITEM_FIELDS.items():
        complete_group = F.when(F.array_size(table[group]) >= len(names), table[group])
        list_fields |= {name: complete_group[i] for i, name in enumerate(names)}
    return _build_past_run_or_null(
        run_no,
        {
            name: list_fields[name] if name in list_fields else table[name]
            for name in PAST_RUN_FIELDS
        },
    )


def merge_past_runs(runs: Column) -> Column:
    """Deduplicate and sort past runs by run number, keeping the last non-null value of each field."""

    def coalesce_fields(earlier: Column, later: Column) -> Column:
        fields = ("run_no", *PAST_RUN_FIELDS)
        return F.struct(
            *(F.coalesce(later[name], earlier[name]).alias(name) for name in fields)
        )

    def merge_duplicates(run_no: Column) -> Column:
        matching_runs = F.filter(runs, lambda run: run["run_no"] == run_no)
        return F.aggregate(
            matching_runs, F.lit(None).cast(PAST_RUN_TYPE), coalesce_fields
        )

    valid_runs = F.filter(runs, lambda run: run["run_no"] >= 0)
    run_numbers = F.sort_array(F.array_distinct(valid_runs["run_no"]))
    return F.when(run_numbers == valid_runs["run_no"], valid_runs).otherwise(
        F.transform(run_numbers, merge_duplicates)
    )


def select_past_run_fields(cards_df: DataFrame, *fields: str) -> DataFrame:
    """Prune ``past_runs`` to the given fields. Spark does not prune nested array fields across a shuffle."""
    struct_args = ", ".join(f"'{field}', run.{field}" for field in fields)
    return cards_df.withColumn(
        "past_runs",
        F.expr(
            f"transform(past_runs, run -> nvl2(run, named_struct({struct_args}), NULL))"
        ),
    )


def past_run_column_name(run_no: int, field: str) -> str:
    """Return the wide-format column name for one field of one past run."""
    return f"prev{run_no}_{field}"


def build_past_run_headers(run_numbers: Sequence[int]) -> dict[str, str]:
    """Map each wide-format past-run column to its CSV header."""
    return {
        past_run_column_name(run_no, field): f"{run_no}{RUN_HEADER_PREFIX}{suffix}"
        for run_no in run_numbers
        for field, suffix in PAST_RUN_FIELDS.items()
    }


def _check_column_limit(num_runs: int) -> None:
    if num_runs > MAX_RUN_NUMBERS:
        raise ValueError(
            f"over {MAX_RUN_NUMBERS} run numbers make too many columns; keep the past runs as rows"
        )


def collect_run_numbers(cards_df: DataFrame) -> list[int]:
    """Collect the distinct run numbers to the driver, where they are needed to build the pivoted schema.

    Raises:
        ValueError: If pivoting them would exceed the column limit.
    """
    run_numbers_df = cards_df.selectExpr("explode(past_runs.run_no) AS run_no").where(
        "run_no >= 0"
    )
    rows = run_numbers_df.distinct().take(MAX_RUN_NUMBERS + 1)
    _check_column_limit(len(rows))
    return sorted(row.run_no for row in rows)


def collect_run_numbers_by_year(
    cards_df: DataFrame, overrides: Sequence[int] | None = None
) -> dict[int, list[int]]:
    """Map each year that has cards to its distinct run numbers, or to ``overrides`` if given.

    Raises:
        ValueError: If pivoting a year's run numbers would exceed the column limit.
    """
    run_numbers = (
        F.expr("filter(past_runs.run_no, number -> number >= 0)")
        if overrides is None
        else F.array(F.lit(0))
    )
    run_numbers_df = cards_df.select(
        race_year().alias("year"), F.explode_outer(run_numbers).alias("run_no")
    ).distinct()
    capped_df = top_per_key(
        run_numbers_df, ["year"], ["run_no"], MAX_RUN_NUMBERS + 2, "rank"
    )
    runs_by_year = dict(
        capped_df.groupBy("year").agg(F.sort_array(F.collect_list("run_no"))).collect()
    )
    _check_column_limit(max(map(len, runs_by_year.values()), default=0))
    return (
        runs_by_year
        if overrides is None
        else dict.fromkeys(runs_by_year, list(overrides))
    )


def pivot_past_runs(cards_df: DataFrame, run_numbers: Sequence[int]) -> DataFrame:
    """Pivot ``past_runs`` into eleven columns for each of ``run_numbers``.

    Raises:
        ValueError: If the result would exceed the column limit. Runs are never dropped to fit it.
    """
    _check_column_limit(len(run_numbers))
    merged_df = cards_df.withColumn("past_runs", merge_past_runs(F.col("past_runs")))
    run_map_df = merged_df.withColumn(
        "past_runs", F.map_from_arrays("past_runs.run_no", "past_runs")
    )
    return run_map_df.selectExpr(
        "* EXCEPT (past_runs)",
        *(
            f"past_runs[{run_no}].{field} AS {past_run_column_name(run_no, field)}"
            for run_no in run_numbers
            for field in PAST_RUN_FIELDS
        ),
    )


def pivot_latest_runs(
    cards_df: DataFrame, run_numbers: Sequence[int] = (1,)
) -> DataFrame:
    """Pivot ``run_numbers`` into columns and put the rest in ``other_runs`` as JSON, in run order; null if none."""
    other_runs = F.nullif(
        F.to_json(F.filter("past_runs", lambda run: ~run["run_no"].isin(*run_numbers))),
        F.lit("[]"),
    )
    wide_df = pivot_past_runs(
        cards_df.withColumn("other_runs", other_runs), run_numbers
    )
    return wide_df.selectExpr("* EXCEPT (other_runs)", "other_runs")


def explode_past_runs(cards_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``past_runs`` into one row per run, with ``keep_cols``, ``run_no`` and the ``past_`` fields."""
    return cards_df.selectExpr(*keep_cols, "explode(past_runs) AS run").selectExpr(
        *keep_cols,
        "run.run_no",
        *(f"run.{field} AS past_{field}" for field in PAST_RUN_FIELDS),
    )


def parse_wide_past_runs(header: Column, fields: Column) -> Column:
    """Parse a wide-format CSV record into an array of past runs, using whichever columns its header has."""

    def get_field(name: Column) -> Column:
        return F.get(fields, F.array_position(header, name).cast("int") - 1)

    def parse_run(run_no: Column) -> Column:
        values = {
            name: get_field(F.concat(run_no, F.lit(RUN_HEADER_PREFIX + suffix)))
            for name, suffix in PAST_RUN_FIELDS.items()
        }
        return _build_past_run_or_null(run_no.try_cast("int"), values)

    run_headers = F.filter(header, lambda name: name.contains(RUN_HEADER_PREFIX))
    run_numbers = F.array_distinct(
        F.transform(
            run_headers, lambda name: F.substring_index(name, RUN_HEADER_PREFIX, 1)
        )
    )
    return evaluate_once(F.transform(run_numbers, parse_run), merge_past_runs)
