"""The finishing table, which is printed on two pages of a race and read in two ways.

``named`` comes from the root page, carries the race's name and stays text. ``results`` comes from
the result page, carries the ids of horse, jockey and trainer, and has six numeric columns.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.datasets.dataset import KEY_HEADERS, Dataset, select_table_body
from formbook.functions.elements import (
    last_segment,
    extract_link_text,
    extract_page_heading,
)
from formbook.operators.elements import ANY_TAG, HREF, TEXT, COMPACT_TEXT, Find, record
from formbook.operators.relational import alias_columns

TABLE_CLASS = "resulttable"
# Field names of the cells in a runner row, from left to right.
CELL_FIELDS = (
    "finish",
    "frame_no",
    "horse_no",
    "horse_name",
    "sex_age",
    "carried_weight",
    "jockey",
    "popularity",
    "win_odds",
    "race_time",
    "margin",
    "passing_order",
    "last_3f",
    "trainer",
    "body_weight",
)
# Maps each field that links to a profile page to the id column extracted from that link.
LINK_ID_FIELDS = {
    "horse_name": "horse_id",
    "jockey": "jockey_id",
    "trainer": "trainer_id",
}

# CSV headers of each dataset, in column order.
NAMED_HEADERS = {
    "race_id": "race_id",
    "race_name": "race_name",
    "finish": "rank",
    "frame_no": "waku",
    "horse_no": "umaban",
    "horse_name": "horse",
    "sex_age": "age_sex",
    "carried_weight": "weight",
    "jockey": "jockey",
    "popularity": "pop",
    "win_odds": "odds",
    "race_time": "time",
    "margin": "margin",
    "passing_order": "passage",
    "last_3f": "last_3f",
    "trainer": "trainer",
    "body_weight": "horse_weight",
}
RESULT_HEADERS = KEY_HEADERS | {
    "finish": "着順",
    "frame_no": "枠番",
    "horse_no": "馬番",
    "horse_name": "馬名",
    "horse_id": "馬ID",
    "sex_age": "性齢",
    "carried_weight": "斤量",
    "jockey": "騎手",
    "jockey_id": "騎手ID",
    "popularity": "人気",
    "win_odds": "単勝オッズ",
    "race_time": "タイム",
    "margin": "着差",
    "passing_order": "通過順",
    "last_3f": "上がり3F",
    "trainer": "調教師",
    "trainer_id": "調教師ID",
    "body_weight": "馬体重",
}


def filter_runner_rows(table: Column) -> Column:
    """Keep the table rows that have a cell for every field. Shorter rows are notes or spacers."""
    return F.filter(table, lambda cells: F.size(cells) >= len(CELL_FIELDS))


def project_cells(
    table: Column, read: Callable[[dict[str, Column]], dict[str, Column]]
) -> Column:
    """Map each runner row's cells to fields by position, ignoring extra cells, and build a struct with ``read``."""

    def parse_runner(cells: Column) -> Column:
        return F.struct(
            *alias_columns(
                **read({name: cells[i] for i, name in enumerate(CELL_FIELDS)})
            )
        )

    return F.transform(filter_runner_rows(table), parse_runner)


def race_name() -> Column:
    """Extract the race name from the title and heading in the ``named`` column."""
    return extract_page_heading(F.col("named.title"), F.col("named.heading"))


def _extract_named_fields(cells: dict[str, Column]) -> dict[str, Column]:
    fields = {
        name: extract_link_text(cell) if name in LINK_ID_FIELDS else cell["text"]
        for name, cell in cells.items()
    }
    return {"race_name": race_name()} | fields


def result_fields(cells: dict[str, Column]) -> dict[str, Column]:
    """Extract a result's text fields and ids from its cells; a missing cell yields null."""
    fields = {name: cell["text"] for name, cell in cells.items()}
    for name, id_field in LINK_ID_FIELDS.items():
        fields[id_field] = F.when(
            cells[name].isNotNull(), last_segment(cells[name]["href"])
        )
    return {name: fields[name] for name in RESULT_HEADERS if name in fields}


_NAMED_CELL = record(text=COMPACT_TEXT, link=Find("a").first(COMPACT_TEXT))
# An unclosed <tr> contains the cells of all subsequent rows, so extra cells are counted but not extracted.
_NAMED_ROW = record(
    cells=Find("td").every(_NAMED_CELL, limit=len(CELL_FIELDS)),
    width=Find("td").count(),
)
_BODY = Find("tbody")
NAMED_RESULTS = Dataset(
    name="named",
    kind="root",
    selection=record(
        title=Find("title").first(COMPACT_TEXT),
        heading=Find("h1").first(COMPACT_TEXT),
        rows=Find(ANY_TAG, "DbTable", TABLE_CLASS, holding=_BODY).first(
            _BODY.first(Find("tr").every(_NAMED_ROW))
        ),
    ),
    table=lambda selected: selected["rows"]["cells"],
    read_rows=partial(project_cells, read=_extract_named_fields),
    headers=NAMED_HEADERS,
)

_RESULT_CELL = record(text=TEXT, href=Find("a").first(HREF))
RESULTS = Dataset(
    name="results",
    kind="result",
    selection=select_table_body(
        TABLE_CLASS, Find("td", children=True).every(_RESULT_CELL)
    ),
    table=lambda selected: selected,
    read_rows=partial(project_cells, read=result_fields),
    headers=RESULT_HEADERS,
    numeric={
        "frame_no": "int",
        "horse_no": "int",
        "carried_weight": "double",
        "popularity": "int",
        "win_odds": "double",
        "last_3f": "double",
    },
)
