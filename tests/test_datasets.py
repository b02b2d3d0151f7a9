"""Tests for extracting the four datasets from hand-written pages, with explicit expected values."""

from collections import defaultdict

import pytest

from formbook.datasets import CARDS, DATASETS, RESULTS
from formbook.functions.keys import SITE_CONFIG_KEY
from formbook.operators import captures, relational
from formbook.operators.extraction import extract, explode_typed_rows
from formbook.sources.archive import RaceRange, scan_archive
from formbook.sources.tables import SCHEMAS
from formbook.workspace import materialize
from tests.brute_force.values import pick
from tests.support.compare import collect_dicts
from tests.support.markup import (
    card_lines,
    card_page,
    past_run_table,
    result_page,
    runner_row,
    tr,
)
from tests.support.rows import make_capture
from tests.support.runs import get_executed_plan, watching_writes

RESULT_PAGE = result_page(
    runner_row(
        1,
        horse_name='<a href="/db/horse/0001/">アオ</a> <span>(外)</span>',
        passing_order="<b>3</b> <b>2</b>",
        trainer='[東]<a href="/db/trainer/0034">乙</a>',
    ),
    runner_row(
        2,
        finish="取消",
        horse_name="クロ",
        carried_weight="▲52.0",
        jockey="<a></a>丙",
        popularity="",
        win_odds="---",
    ),
    tr("注記"),
    head="<title>テスト記念 【2024年1月5日1R】結果</title><h1>見出し</h1>",
)
PAYOUT_TABLE = (
    tr("単勝", 3, "450円", "馬単", "3-7", "1,230円")
    + tr("複勝", "3<br>7<br>9", "150円<br>210円", "余り", 1)
    + tr("枠連", "2-4", "発売なし")
    + tr("3-7", "600円", label="馬連")
    + tr("ワイド", "3-7<br>3-9", "<b>500</b>円<br><b>800</b>円")
)
CARD_PAGE = card_page(*card_lines())
# Each case is a separate meeting, given as a list of (race number, html, status) captures.
CASES = {
    "finishing table": [(1, RESULT_PAGE, 200)],
    "no tbody": [(1, RESULT_PAGE.replace("<tbody>", ""), 200)],
    "no marker": [(1, RESULT_PAGE.replace("【", ""), 200)],
    "no heading": [(1, RESULT_PAGE.replace("【", "").replace("h1>", "h2>"), 200)],
    "status 203": [(1, RESULT_PAGE, 203)],
    "no opener": [(2, RESULT_PAGE, 200), (3, RESULT_PAGE, 200)],
    "gap": [(3, RESULT_PAGE, 200), (1, RESULT_PAGE, 200)],
    "opener without payouts": [
        (1, result_page(runner_row(1), payouts=None), 200),
        (2, RESULT_PAGE, 200),
    ],
    "failure after success": [
        (1, RESULT_PAGE, 200),
        (1, result_page(runner_row(9)), 500),
        (1, None, None),
    ],
    "emptied": [(1, RESULT_PAGE, 200), (1, "", 200)],
    "payouts": [(1, result_page(payouts=PAYOUT_TABLE), 200)],
    "card": [(1, CARD_PAGE, 200)],
    "no horse numbers": [(1, CARD_PAGE.replace("馬番", "番号"), 200)],
    "look-alike label": [(1, CARD_PAGE.replace("性·齢", "性・齢"), 200)],
    "unlabelled past run": [(1, CARD_PAGE.replace("<th>前走</th>", ""), 200)],
    "repeated label": [
        (1, card_page(*card_lines(), tr("50.0", "51.0", label="斤量")), 200)
    ],
    "three figures": [(1, CARD_PAGE.replace("<span>M</span>", ""), 200)],
    "repeated run": [
        (
            1,
            card_page(
                *card_lines(),
                tr("", past_run_table("9", ()), label="再", attributes="class=zensou1"),
            ),
            200,
        )
    ],
}


@pytest.fixture(scope="module")
def found(spark):
    """Return a function that looks up the extracted rows for a case and dataset, in page order."""
    case_by_meeting = {f"202401{day:02d}06": case for day, case in enumerate(CASES, 1)}
    archive = [
        make_capture(f"{meeting}{race_no:02d}", kind, html, time_offset, status=status)
        for meeting, case in case_by_meeting.items()
        for time_offset, (race_no, html, status) in enumerate(CASES[case])
        for kind in ("root", "result", "card")
    ]
    pages_df = materialize(
        extract(
            spark.createDataFrame(archive, SCHEMAS["race_pages"]), *DATASETS.values()
        )
    )
    rows = defaultdict(list)
    for name, dataset in DATASETS.items():
        for row in collect_dicts(
            explode_typed_rows(pages_df, dataset).orderBy("race_id", "row_no")
        ):
            rows[case_by_meeting[row["race_id"][:10]], name].append(row)
    return lambda case, dataset, *columns: [
        tuple(pick(row, *columns).values()) for row in rows[case, dataset]
    ]


def test_named_results_prefer_link_text_and_keep_string_types(found):
    columns = (
        "race_name",
        "finish",
        "horse_name",
        "jockey",
        "passing_order",
        "trainer",
        "carried_weight",
        "win_odds",
    )
    assert found("finishing table", "named", *columns) == [
        ("テスト記念", "1", "アオ", "騎手1", "32", "乙", "57.0", "1.5"),
        ("テスト記念", "取消", "クロ", "", "22", "師", "▲52.0", "---"),
    ]


def test_results_extract_full_cell_text_ids_and_numeric_values(found):
    columns = (
        "horse_name",
        "horse_id",
        "jockey_id",
        "passing_order",
        "trainer",
        "trainer_id",
        "carried_weight",
        "popularity",
    )
    assert found("finishing table", "results", *columns) == [
        ("アオ (外)", "0001", "001", "3 2", "[東]乙", "0034", 57.0, 1),
        ("クロ", "", "", "2 2", "[東]師", "07", None, None),
    ]


def test_race_name_falls_back_to_heading_then_unknown(found):
    assert [
        found(case, "named", "race_name")[0] for case in ("no marker", "no heading")
    ] == [("見出し",), ("Unknown",)]


@pytest.mark.parametrize(
    ("case", "named", "results", "payouts"),
    [
        ("no tbody", 0, 2, 1),
        ("status 203", 0, 2, 1),
        ("no opener", 0, 0, 0),
        ("gap", 4, 4, 2),
        ("opener without payouts", 3, 3, 0),
        ("failure after success", 2, 2, 1),
        ("emptied", 0, 0, 0),
    ],
)
def test_row_counts(found, case, named, results, payouts):
    assert [
        len(found(case, dataset)) for dataset in ("named", "results", "payouts")
    ] == [named, results, payouts]


def test_payouts_are_paired_by_position(found):
    assert found("payouts", "payouts", "bet_type", "combination", "payout_yen") == [
        ("単勝", "3", 450),
        ("馬単", "3-7", 1230),
        ("複勝", "3", 150),
        ("複勝", "7", 210),
        ("枠連", "2-4", None),
        ("ワイド", "3-7", 500),
        ("ワイド", "3-9", None),
    ]


def test_card_columns_are_parsed_right_to_left(found):
    past_run = dict(
        run_no=1,
        meeting="5凪原8",
        date="23/12/24",
        course="芝2000",
        finish="3",
        race_name="テスト特別",
    )
    past_run |= dict(popularity="4人", race_time="2:00.1", last_3f="35.0", pace="M")
    past_run |= dict(passing_order="5-5-4", winner_margin="シロ(0.3)")
    assert found("card", "cards", *CARDS.fields, "past_runs") == [
        ("1", "1", "アオ", "0001", "牡4", "4.5", "2", "57.0", [past_run]),
        ("2", "2", "クロ", "horse", "牝5", None, None, "55.0", []),
    ]


def test_card_variations(found):
    assert found("no horse numbers", "cards") == []
    assert found("look-alike label", "cards", "sex_age") == [(None,), (None,)]
    assert found("unlabelled past run", "cards", "past_runs") == [([],), ([],)]
    assert found("repeated label", "cards", "carried_weight") == [("51.0",), ("50.0",)]


@pytest.mark.parametrize(
    ("case", "finish", "race_time"),
    [("three figures", "3", None), ("repeated run", "9", "2:00.1")],
)
def test_past_run_field_groups_use_last_complete_set_or_null(
    found, case, finish, race_time
):
    ((past_run,),) = found(case, "cards", "past_runs")[0]
    assert (past_run["finish"], past_run["race_time"]) == (finish, race_time)


def test_pages_are_parsed_once_and_date_filter_is_pushed_down(spark, tables):
    archive_df = scan_archive(spark, tables.data_dir, RaceRange.of(2024))
    plans = []
    with watching_writes(plans.append):
        plans.append(get_executed_plan(extract(archive_df, *DATASETS.values())))
    assert "".join(plans).count("MapInArrow") == 1
    assert (
        "GreaterThanOrEqual(url,https://races.example/db/race/20240101)"
        in get_executed_plan(archive_df)
    )


def test_fallback_plans_return_same_pages_as_broadcast_join(spark, tables, monkeypatch):
    def collect_current_ids(expected_operator):
        pages_df = captures.get_current_pages(
            captures.label_captures(scan_archive(spark, tables.data_dir))
        )
        assert expected_operator in get_executed_plan(pages_df)
        return sorted(pages_df.select("capture_id").collect())

    broadcast_ids = collect_current_ids("BroadcastHashJoin")
    monkeypatch.setattr("formbook.operators.addresses.MAX_BITMAP_BYTES", 0)
    assert collect_current_ids("WindowGroupLimit") == broadcast_ids
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    assert collect_current_ids("SortMergeJoin") == broadcast_ids


def test_site_url_is_configurable(spark, configure):
    configure(SITE_CONFIG_KEY, "http://mirror.example")
    page = make_capture(
        "202401010601",
        "result",
        RESULT_PAGE,
        url="http://mirror.example/db/race/202401010601/raceresult.html",
    )
    assert (
        explode_typed_rows(
            extract(spark.createDataFrame([page], SCHEMAS["race_pages"]), RESULTS),
            RESULTS,
        ).count()
        == 2
    )
