"""Small edge-case tables. All data is synthetic, and much of it is deliberately malformed."""

import re
from random import Random

from formbook.datasets import NAMED_RESULTS, RESULTS
from tests.support import rows
from tests.support.markup import (
    card_lines,
    card_page,
    past_run_table,
    result_page,
    runner_row,
    tr,
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    "---",
    "3.0",
    "3.5",
    " 2\n",
    "+4",
    "-1",
    "0",
    "1e1",
    "8.",
    ".5",
    "1,024.5",
    "inf",
    "NaN",
    "12f",
]
EDGE_CASE_NUMBERS += ["１２", "2147483648", "1e999", "1.25e9", "4e-7", "▲52.0"]
EDGE_CASE_IDS = [None, "", "horse", "?ref=top", "0001", "1", "0002\n"]
EDGE_CASE_NAMES = [None, "", "(外)", "　ウマ1(外)", "ウマ2", 'a,"b"\r\nc', " 改名 "]
EDGE_CASE_CELLS = {
    "finish": [
        None,
        "",
        "1",
        "1.0",
        "2",
        "0",
        "取消",
        "除外",
        "中止",
        "失格",
        "2147483647",
    ],
    "frame_no": EDGE_CASE_NUMBERS,
    "horse_no": EDGE_CASE_NUMBERS,
    "horse_name": EDGE_CASE_NAMES,
    "horse_id": EDGE_CASE_IDS,
    "sex_age": [None, "セ10", "牝", "牡4\n", "牝3"],
    "carried_weight": [*EDGE_CASE_NUMBERS, "☆", "△51.5"],
    "jockey": EDGE_CASE_NAMES,
    "jockey_id": EDGE_CASE_IDS,
    "popularity": EDGE_CASE_NUMBERS,
    "win_odds": EDGE_CASE_NUMBERS,
    "race_time": [
        None,
        "59.9",
        "1:00.0",
        "0:00.0",
        "1:60.0",
        "10:00.0",
        "9.5",
        "2:01.3",
    ],
    "margin": [None, "同着", "ハナ", "大差", "3/4", "1 1/4", "1/0", "12", "123", "1.5"],
    "passing_order": [None, "1", "3-2 1", "3--2", "100", "12-11"],
    "last_3f": EDGE_CASE_NUMBERS,
    "trainer": EDGE_CASE_NAMES,
    "trainer_id": EDGE_CASE_IDS,
    "body_weight": [None, "480", "480(0)", "480(-12)", "計不", "48(+2)", "480()"],
}
EDGE_CASE_RUN_FIELDS = {
    "run_no": [None, -1, 0, 1, 1, 2, 12],
    "meeting": [None, "12", "1凪原2"],
    "date": [
        None,
        "19/12/28",
        "99/12/31",
        "00/02/29",
        "19/02/29",
        "24/12/28",
        "25/06/01",
        "2019/12/28",
    ],
    "course": [None, "", "芝2000", "ダ1150", "直線"],
    "finish": [None, "", "1", "2", "中止"],
    "race_time": [None, "1:59.0", "2:01.5"],
    "last_3f": EDGE_CASE_NUMBERS,
    "winner_margin": [None, "", 'シロ\n("0.3")'],
}
RACE_DATES = [
    "20191228",
    "20200229",
    "20200301",
    "20200529",
    "20210228",
    "20241228",
    "20250601",
]
MALFORMED_RACE_IDS = [
    "201902290101",
    "202003011101",
    "202003010113",
    "202003010101.0",
    "202003010101\n",
    "x",
]


def _corrupt_row(row: dict, rng: Random, probability: float) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_CELLS.items()
        if rng.random() < probability
    }


def _generate_saved_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_past_run() -> dict | None:
        return (
            {name: rng.choice(values) for name, values in EDGE_CASE_RUN_FIELDS.items()}
            if rng.random() < 0.9
            else None
        )

    results, payouts, cards = [], [], []
    for race_id in [
        f"{day}01{number:02d}" for day in RACE_DATES for number in (2, 3, 12)
    ] + MALFORMED_RACE_IDS:
        for load_id in rng.sample(range(1, 30), rng.choice([1, 1, 3])):
            for number in range(1, rng.choice([2, 4, 7])):
                load_kwargs = dict(load_id=load_id, at=rng.uniform(-2e6, 3e6))
                past_runs = rng.choice(
                    [
                        None,
                        [],
                        [generate_past_run() for _ in range(4)],
                        [generate_past_run() for _ in range(2)],
                    ]
                )
                results.append(
                    _corrupt_row(rows.result(race_id, number, **load_kwargs), rng, 0.3)
                )
                cards.append(
                    _corrupt_row(
                        rows.make_card_row(
                            race_id, number, past_runs=past_runs, **load_kwargs
                        ),
                        rng,
                        0.15,
                    )
                )
                for _ in range(5):
                    bet_type, combination = rng.choice(
                        [
                            ("単勝", number),
                            ("複勝", "01"),
                            ("枠連", "2-2"),
                            ("馬連", "2-2"),
                            ("馬連", "2-1"),
                            ("馬連", "1-2"),
                        ]
                        + [
                            ("馬単", "2-1"),
                            ("ワイド", "1→2"),
                            ("3連複", "4-1-2"),
                            ("3連単", "1-2"),
                            (None, 1),
                            ("単勝", None),
                        ]
                    )
                    yen = rng.choice(
                        [
                            150,
                            155,
                            156,
                            "250.0",
                            0,
                            None,
                            "発売なし",
                            30_000_000_000,
                            12_340,
                        ]
                    )
                    payouts.append(
                        rows.make_payout_row(
                            race_id, bet_type, combination, yen, **load_kwargs
                        )
                    )
    tables = {"result_rows": results, "payout_rows": payouts, "card_rows": cards}
    return {name: table + rng.sample(table, 10) for name, table in tables.items()}


def _corrupt_html(html: str, rng: Random) -> str:
    """Randomly drop, duplicate or uppercase a few tags, insert stray markup, and sometimes truncate the page."""
    tokens = re.split("(<[^>]*>)", html)
    noise_fragments = [
        "<table>",
        "</td>",
        "<tbody>",
        "<br>",
        "<!-- <td> -->",
        "&nbsp;",
        "\n ",
        "<a>",
        "<span>",
        "<td/>",
        "a < b",
    ]
    for i in rng.sample(range(1, len(tokens), 2), 3):
        tokens[i] = rng.choice(
            [
                "",
                tokens[i] * 2,
                tokens[i].upper(),
                tokens[i] + rng.choice(noise_fragments),
            ]
        )
    return "".join(
        tokens if rng.random() < 0.8 else tokens[: rng.randrange(len(tokens))]
    )


def _generate_race_pages(rng: Random) -> list[dict]:
    links = '<a href="https://races.example/db/horse/0002?x=1#y"></a><a href="/db/horse/0002//">別</a>'
    edge_case_runner = runner_row(
        2,
        finish="1.0",
        win_odds="1e9",
        horse_name=links,
        jockey="<a href>丙</a>",
        margin='a,"b"\nc',
    )
    payouts = tr(
        "単勝", 1, "1,500円", "ワイド", "1-2<br>1-3", "<b>500</b>円<br>800円", "余り"
    )
    result_html = result_page(
        runner_row(1),
        edge_case_runner,
        runner_row(3, horse_no=1),
        tr("注記"),
        payouts=payouts,
    )
    duplicate_run = tr(
        past_run_table("9", ()),
        past_run_table("1", ()),
        "surplus",
        label="斤量",
        attributes="class=zensou01",
    )
    high_numbered_run = tr(
        past_run_table(), label="前走", attributes="class='zensou14 zensou2'"
    )
    unnumbered_run = tr(past_run_table(), "", label="馬\n番", attributes="class=zensou")
    pages = {
        "root": result_html,
        "result": result_html,
        "card": card_page(
            *card_lines(), duplicate_run, high_numbered_run, unnumbered_run
        ),
    }

    captures = []
    for kind, html in pages.items():
        for day in RACE_DATES[1:3] + RACE_DATES[-1:]:
            captures.append(rows.make_capture(f"{day}0101", kind, html))
            for _ in range(24):
                status = rng.choice(
                    [200] * 6 + [203, 304, 403, 404, 429, 500, 600, None]
                )
                page = rng.choice(
                    [None, "", html, *(_corrupt_html(html, rng) for _ in range(9))]
                )
                offset_seconds = rng.choice(
                    [0, 0.999999, 1, 1.5, 601.5, 1201.500001, 3599, 3600]
                )
                captures.append(
                    rows.make_capture(
                        f"{day}01{rng.randint(2, 9):02d}",
                        kind,
                        page,
                        offset_seconds,
                        status=status,
                    )
                )
        captures += [
            rows.make_capture(race_id, kind, html)
            for race_id in [*MALFORMED_RACE_IDS, "202102280102", "202102280202"]
        ]
        captures += [
            rows.make_capture("202102280201", kind, page, offset_seconds)
            for offset_seconds, page in enumerate([html, "工事中"])
        ]
    captures.append(
        rows.make_capture(
            "202002290112",
            "root",
            result_page(runner_row(1), head="<title>【無名】</title>"),
        )
    )
    shuffled_ids = rng.sample([page["capture_id"] for page in captures], len(captures))
    captures = [
        page | {"capture_id": capture_id}
        for page, capture_id in zip(captures, shuffled_ids)
    ]
    return captures + rng.sample(captures, 20)


def _generate_raw_captures() -> list[dict]:
    html = result_page(runner_row(1), runner_row(2))
    content_type_meta = (
        '<META HTTP-EQUIV="Content-Type" CONTENT="text/html; Charset=EUC-JP">'
    )
    bodies = [
        *(html.encode(charset) for charset in ("utf-8", "euc-jp", "shift_jis")),
        ("<meta charset=shift_jis>" + html).encode("utf-8-sig"),
        ('<meta name="a" content="b">' + content_type_meta + html).encode("euc-jp")
        + b"\xff",
        ("<meta charset='latin-1'><meta charset='utf-8'>" + html).encode("shift_jis"),
        ("<!-- <meta charset=utf-8> -->" + html).encode("euc-jp"),
        (" " * 2048 + "<meta charset=utf-8>" + html).encode("shift_jis"),
        ("<meta charset=UTF-8>" + html).encode("shift_jis"),
        html.encode() + b"\xff\xe3\x81",
        b"\xef\xbb\xbf",
        b"",
    ]
    captures = [
        rows.make_raw_capture(f"2020030101{i + 1:02d}", body)
        for i, body in enumerate(bodies)
    ]
    return [
        *captures,
        captures[1],
        rows.make_raw_capture("202003010201", None),
        rows.make_raw_capture("202003010202", bodies[0]),
    ]


def _generate_export_files() -> list[dict]:
    named_header, results_header = (
        ",".join(dataset.headers.values()) for dataset in (NAMED_RESULTS, RESULTS)
    )
    named_record = (
        '202003010102,"杯, ""一""\r\n二",1,1,{},ウマ1(外),牡4' + ",x" * 9 + ",{}\n"
    )
    result_record = "202003010102,0,1,3.0,1, ウマ ,0001" + ",2.50" * 13
    return [
        rows.make_export_file(
            "named",
            named_header
            + "\n"
            + "".join(named_record.format(*pair) for pair in ["1a", "1a", "xa", "2a"]),
        ),
        rows.make_export_file(
            "named",
            f"{named_header}\n{named_record.format('1.0', 'b')}{named_header}\n",
            at=5,
        ),
        rows.make_export_file(
            "results",
            f"\r\n{results_header}\r\n\r\n{result_record}\r\n \r\n{result_record},extra\r\n{result_record}",
        ),
        rows.make_export_file(
            "results",
            '馬名,レースID,馬名\nfirst,202003010103,second\n"",202003010103,"cut\noff',
            "a_temp.csv",
        ),
        rows.make_export_file(
            "results",
            "レースID,馬名\n202003010104,".encode() + b'\xe3\x81 5" tall\n,\n',
        ),
        rows.make_export_file("results", "馬名\nno key column\n"),
        rows.make_export_file(
            "payouts",
            "レースID,券種,払戻金\n202003010102,単勝,450.0\n202003010102,単勝,450.0\n",
        ),
        rows.make_export_file(
            "payouts",
            "レースID,払戻金\n202003010102,1\n202003010103,9007199254740993\n",
            "b_temp.csv",
            at=9,
        ),
        rows.make_export_file(
            "cards",
            "レースID,2走前_着順,馬名,11走前_日付,2走前_着順\n202003010102,3,ウマ,,9\n202003010102,,,,\n",
        ),
        *(
            rows.make_export_file(dataset, body)
            for dataset in ("named", "payouts")
            for body in (None, b"", "")
        ),
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for the input tables, excluding venues."""
    rng = Random(7)
    date_ranges = [
        ("20200229", "20200301"),
        ("20200301", "20200229"),
        ("20190229", "20200301"),
        ("20200301", "2020-03-01"),
    ]
    date_ranges += [
        (None, "20200301"),
        ("20210228", "20210228"),
        ("20200101", "20200405"),
    ]
    venue_lists = [None, [], ["02", None, "01", "02", "1", "11"]]
    web_pages = [
        None,
        "",
        "<title></title><NAV><A HREF=/a?b&amp;c/>x<a>y</nav><a>z",
        "<div class='ads'><div class='x ad'/>",
    ]
    web_pages.append(
        "<article><p>a<!-- <p> -->b<p> <script>'<p>'</script></p></p><b><p>c</article><p>d<h1>　&lt;"
    )
    return _generate_saved_tables(rng) | {
        "race_pages": _generate_race_pages(rng),
        "raw_captures": _generate_raw_captures(),
        "export_files": _generate_export_files(),
        "pages": [
            dict(page_id=-i - 1, url="made up", html=html)
            for i, html in enumerate(web_pages)
        ],
        "crawl_requests": [
            rows.make_request(dataset, *date_range, venues)
            for dataset in ("named", "results", "payouts", "cards", "odds")
            for date_range in date_ranges
            for venues in rng.sample(venue_lists, 2)
        ],
    }
