"""Tests for column expressions, using hand-picked values and pure-Python reference implementations."""

from datetime import UTC, date, datetime
from itertools import permutations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.functions import (
    arrays,
    bets,
    elements,
    keys,
    numbers,
    racing,
    text,
    times,
)
from tests.brute_force import values


@pytest.fixture
def evaluate(spark):
    def run(function, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [
            row[0] for row in df.coalesce(1).select(function(F.col("value"))).collect()
        ]

    return run


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip, {"　\xa0\x1f a b\n": "a b", "\u200ba": "\u200ba", None: None}),
        (numbers.clean_money, {"1,230円": "1230", "発売なし": "発売なし"}),
        (
            elements.last_segment,
            {
                "/db/horse/01/": "01",
                "/db/horse/01": "01",
                "/a/?b=c": "?b=c",
                "/": "",
                None: "",
            },
        ),
        (
            elements.second_last_segment,
            {"/db/horse/01/": "01", "/db/horse/01": "horse", "01": None, None: None},
        ),
        (
            lambda classes: elements.has_class(classes, "ad"),
            {"x ad": True, "ads": False, "bad": False, None: False},
        ),
        (
            lambda classes: elements.extract_class_index(classes, "run"),
            {"rerun1 run12 run3": "12", "run run3": None, "run1x": None, None: None},
        ),
        (racing.known_id, {"007": "007", "": None, "7\n": None, "７": None}),
        (racing.place, {"1": 1, "2.0": 2, "0": None, "中止": None}),
        (racing.is_start, {"取消": False, "除外": False, "中止": True, None: True}),
        (
            racing.seconds,
            {
                "1:58.9": 118.9,
                "59.9": 59.9,
                "0:00.0": None,
                "1:60.0": None,
                "9.5": None,
            },
        ),
        (racing.positions, {"3-2 1": [3, 2, 1], "3--2": None, "": None}),
        (
            racing.margin_lengths,
            {"クビ": 0.25, "1 1/4": 1.25, "3/4": 0.75, "12": 12.0, "1/0": None},
        ),
        (racing.base_name, {" アオ (外)": "アオ", "(外)": None}),
        (
            lambda date_text: racing.run_date(date_text, F.lit(date(2000, 3, 1))),
            {
                "99/12/31": date(1999, 12, 31),
                "00/02/29": date(2000, 2, 29),
                "00/03/01": None,
                "01/02/29": None,
            },
        ),
    ],
)
def test_string_expressions_return_expected_values(evaluate, function, cases):
    assert evaluate(function, cases) == list(cases.values())


def test_parse_number_matches_python_reference(evaluate):
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product("05.e- f", repeat=length)
    ]
    inputs += [
        None,
        "inf",
        "NaN",
        "1e999",
        "１２",
        "1_000",
        "2147483648",
        "9007199254740993",
        "3.0000000000000000001",
    ]
    parsed = evaluate(
        lambda value: F.struct(
            *(
                numbers.parse_number(value, dtype)
                for dtype in ("double", "int", "bigint")
            )
        ),
        inputs,
    )
    assert parsed == [
        (values.number(raw), values.parse_int(raw), values.parse_int(raw, 64))
        for raw in inputs
    ]


def test_plain_decimal_uses_shortest_form_without_exponent(evaluate):
    rng = Random(1)
    doubles = [0.0, 57.0, 0.1, 1e7, 1e-3, -1.25e-9, 2e23, 1e300]
    doubles += [
        float(f"{rng.randint(-99999, 99999)}e{rng.randint(-30, 30)}")
        for _ in range(500)
    ]
    expected = [np.format_float_positional(value, trim="0") for value in doubles]
    assert evaluate(numbers.plain_decimal, doubles, "double") == expected


def test_parse_day_accepts_only_valid_calendar_dates(evaluate):
    years = ["0000", "0004", "1900", "2000", "2023", "2024", "2100", "9999"]
    inputs = [
        f"{year}{month:02d}{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    inputs += [None, "2024011", "2024-01-01", "20240101\n"]
    assert evaluate(keys.parse_day, inputs) == [values.parse_day(raw) for raw in inputs]


@pytest.mark.parametrize("kind", keys.PAGE_NAMES)
def test_page_url_round_trips(evaluate, kind):
    def round_trip(day):
        url = keys.build_page_url(
            keys.build_race_key(keys.build_meeting_key(day, F.lit("06")), F.lit(3)),
            F.lit(kind),
        )
        return F.array(*keys.parse_page_url(url).values())

    assert evaluate(round_trip, [date(2024, 1, 5)], "date") == [[kind, "202401050603"]]


def test_tokens_strips_whitespace_and_drops_empty_nodes(evaluate):
    assert evaluate(text.tokens, [["　3", " ", "2 "], []], "array<string>") == [
        ["3", "2"],
        [],
    ]


def test_chunk_cells_drops_incomplete_last_chunk(evaluate):
    chunks = evaluate(
        lambda cells: arrays.chunk_cells(cells, 3),
        [[], [1, 2], list(range(8))],
        "array<int>",
    )
    assert chunks == [[], [], [[0, 1, 2], [3, 4, 5]]]


def test_zip_shortest_truncates_to_shorter_array(evaluate):
    zipped = evaluate(
        lambda left: arrays.zip_shortest(left, F.lit([7, 8])),
        [[], [1], [1, 2, 3]],
        "array<int>",
    )
    assert zipped == [[], [(1, 7)], [(1, 7), (2, 8)]]


def test_trifecta_probabilities_sum_to_one(evaluate):
    orders = [list(order) for order in permutations([0.5, 0.25, 0.15, 0.1], 3)]
    probs = evaluate(
        lambda order: bets.ticket_probability(order, F.lit(bets.TRIFECTA.name)),
        orders,
        "array<double>",
    )
    assert sum(probs) == pytest.approx(1)


def test_utc_week_start_ignores_session_time_zone(evaluate):
    assert evaluate(
        times.utc_week_start, [datetime(2026, 2, 1, 23, 59, tzinfo=UTC)], "timestamp"
    ) == [date(2026, 1, 26)]
