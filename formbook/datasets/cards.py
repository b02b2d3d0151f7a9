"""Parsing of the race card, a transposed table with one column per runner, ordered right to left.

Each line (HTML table row) has a label and one cell per runner. Field lines hold one runner attribute,
and past-run lines hold one previous race per runner. The card is transposed within the page's
DataFrame row by zipping one array per field, which avoids a shuffle.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.datasets.dataset import KEY_HEADERS, Dataset, select_table_body
from formbook.datasets.past_runs import (
    PAST_RUN_TABLE,
    PAST_RUN_TYPE,
    merge_past_runs,
    parse_past_run,
)
from formbook.functions.arrays import evaluate_once
from formbook.functions.elements import (
    extract_class_index,
    has_class,
    extract_odds_and_rank,
    second_last_segment,
)
from formbook.operators.elements import (
    CLASS,
    HREF,
    TAG,
    TEXT,
    Find,
    ElementExtractor,
    record,
)
from formbook.operators.relational import alias_columns

PAST_RUN_CLASS = "zensou"
SPACER_CLASS = "BeforRaces"
# Label substring that identifies each runner field's line; the first match takes precedence.
# The name label contains an ideographic space, and the dot in the sex/age label is U+00B7.
FIELD_LABELS = {
    "frame_no": "枠番",
    "horse_no": "馬番",
    "horse_name": "馬　名",
    "sex_age": "性·齢",
    "win_odds": "単勝",
    "carried_weight": "斤量",
}
# CSV headers of the runner fields, in column order.
RUNNER_HEADERS = {
    "frame_no": "枠番",
    "horse_no": "馬番",
    "horse_name": "馬名",
    "horse_id": "馬ID",
    "sex_age": "性齢",
    "win_odds": "単勝オッズ",
    "popularity": "人気",
    "carried_weight": "斤量",
}
# Extractors for the parts of a cell that runner fields are parsed from.
RUNNER_CELL = {
    "text": TEXT,
    "horse": Find("a", "bamei").first(record(text=TEXT, href=HREF)),
    "spans": Find("span").every(TEXT, limit=2),
}


def build_card_selector(cell: ElementExtractor) -> ElementExtractor:
    """Build a selector for a card's table rows that applies the ``cell`` extractor to each cell."""
    cells = Find("td", children=True).every(cell)
    return select_table_body(
        "megamoriTable",
        record(label=Find("th").first(TEXT), classes=CLASS, cells=cells),
    )


def label_to_field(label: Column) -> Column:
    """Map a line's label to its runner field name, or null if none matches."""
    return F.coalesce(
        *(
            F.when(label.contains(keyword), field)
            for field, keyword in FIELD_LABELS.items()
        )
    )


def card_lines(card: Column) -> Column:
    """Parse the labelled rows extracted by :func:`build_card_selector`; null if the page has no card.

    Each struct has ``label``, ``runner_field``, ``classes``, ``cells``, ``run_digits`` (set for
    past-run lines) and ``numbers_runners`` (true for horse-number lines).
    """

    def parse_line(row: Column) -> Column:
        label = F.translate(row["label"], "\n", "")
        return F.struct(
            *alias_columns(
                label=label,
                runner_field=label_to_field(label),
                numbers_runners=row["label"].contains(FIELD_LABELS["horse_no"]),
                run_digits=extract_class_index(row["classes"], PAST_RUN_CLASS),
                classes=row["classes"],
                cells=row["cells"],
            )
        )

    return F.transform(F.filter(card, lambda row: row["label"].isNotNull()), parse_line)


def count_runners(lines: Column) -> Column:
    """Return the number of cells in the first horse-number line, or 0 if there is no such line."""
    horse_no_line = F.get(F.filter(lines, lambda line: line["numbers_runners"]), 0)
    return F.coalesce(F.array_size(horse_no_line["cells"]), F.lit(0))


def _cell_text(cell: Column) -> Column:
    return cell["text"]


# Maps each runner field to its source line's ``runner_field`` and a parser for that line's cells.
_FIELD_PARSERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "frame_no": ("frame_no", _cell_text),
    "horse_no": ("horse_no", _cell_text),
    "horse_name": ("horse_name", lambda cell: cell["horse"]["text"]),
    "horse_id": ("horse_name", lambda cell: second_last_segment(cell["horse"]["href"])),
    "sex_age": ("sex_age", _cell_text),
    "win_odds": ("win_odds", lambda cell: extract_odds_and_rank(cell["spans"])[0]),
    "popularity": ("win_odds", lambda cell: extract_odds_and_rank(cell["spans"])[1]),
    "carried_weight": ("carried_weight", _cell_text),
}


def extract_field_values(lines: Column, num_runners: Column, field: str) -> Column:
    """Extract one field for every runner, using only lines with exactly one cell per runner.

    If a label is duplicated, each runner gets the last non-null value.
    """
    source_field, parse_cell = _FIELD_PARSERS[field]
    field_lines = F.filter(
        lines,
        lambda line: (line["runner_field"] == source_field)
        & (F.size(line["cells"]) == num_runners),
    )

    def merge_line(acc: Column, line: Column) -> Column:
        return F.zip_with(
            acc, line["cells"], lambda value, cell: F.coalesce(parse_cell(cell), value)
        )

    return F.aggregate(
        field_lines, F.array_repeat(F.lit(None).cast("string"), num_runners), merge_line
    )


def _extract_past_runs(lines: Column, num_runners: Column) -> Column:
    """Extract each runner's past runs, assigning cells to runners from left to right and skipping spacers."""

    def append_runs(histories: Column, line: Column) -> Column:
        cells = F.filter(
            line["cells"], lambda cell: ~has_class(cell["classes"], SPACER_CLASS)
        )
        run_no = line["run_digits"].try_cast("int")
        runs = F.transform(
            F.slice(cells, 1, num_runners),
            lambda cell: parse_past_run(cell["past_run"], run_no),
        )
        return F.zip_with(
            histories, runs, lambda history, run: F.concat(history, F.array(run))
        )

    past_run_lines = F.filter(lines, lambda line: line["run_digits"].isNotNull())
    empty_histories = F.array_repeat(
        F.array().cast(f"array<{PAST_RUN_TYPE}>"), num_runners
    )
    return F.transform(
        F.aggregate(past_run_lines, empty_histories, append_runs), merge_past_runs
    )


def transpose_card(table: Column) -> Column:
    """Transpose a card's lines into one struct per runner, starting with the rightmost column."""

    def transpose(lines: Column, num_runners: Column) -> Column:
        fields = {
            field: extract_field_values(lines, num_runners, field)
            for field in RUNNER_HEADERS
        }
        return F.reverse(
            F.arrays_zip(
                *alias_columns(
                    **fields, past_runs=_extract_past_runs(lines, num_runners)
                )
            )
        )

    return evaluate_once(
        table,
        lambda lines: evaluate_once(count_runners(lines), partial(transpose, lines)),
    )


CARDS = Dataset(
    name="cards",
    kind="card",
    selection=build_card_selector(
        record(**RUNNER_CELL, classes=CLASS, past_run=PAST_RUN_TABLE)
    ),
    table=card_lines,
    read_rows=transpose_card,
    headers=KEY_HEADERS | RUNNER_HEADERS,
)

# Produces one placeholder per row of CARDS, which is much cheaper for jobs that only need row counts.
COUNTED_CARDS = replace(
    CARDS,
    selection=build_card_selector(TAG),
    read_rows=lambda lines: F.when(
        lines.isNotNull(), F.array_repeat(F.lit(True), count_runners(lines))
    ),
)
