"""HTML builders for race pages. All names and IDs are synthetic."""

from tests.brute_force.values import CELL_COLUMNS


def tr(*cells: object, attributes: str = "", label: str | None = None) -> str:
    header_cell = "" if label is None else f"<th>{label}</th>"
    return f"<tr {attributes}>{''.join(f'<td>{cell}</td>' for cell in cells)}{header_cell}</tr>\n"


def runner_row(number: int, **overrides: object) -> str:
    """Return the HTML table row for horse ``number``. The finishing position defaults to ``number``."""
    cells = {
        "finish": number,
        "frame_no": (number + 1) // 2,
        "horse_no": number,
        "horse_name": f'<a href="/db/horse/{number:04d}/">ウマ{number}</a>',
        "sex_age": "牡4",
        "carried_weight": "57.0",
        "jockey": f'<a href="/db/jockey/{number:03d}/">騎手{number}</a>',
        "popularity": number,
        "win_odds": f"{number}.5",
        "race_time": f"1:5{number % 10}.0",
        "margin": "",
        "passing_order": f"<b>{number}</b> <b>{number}</b>",
        "last_3f": "34.5",
        "trainer": '[東]<a href="/db/trainer/07/">師</a>',
        "body_weight": "480(+2)",
    } | overrides
    return tr(*(cells[name] for name in CELL_COLUMNS))


WIN_PAYOUT = tr("単勝", 1, "150円")


def result_page(
    *runners: str,
    payouts: str | None = WIN_PAYOUT,
    head: str = "<title>試走【1R】</title>",
) -> str:
    """Return HTML that parses as both a root page and a result page."""
    payouts_html = (
        ""
        if payouts is None
        else f'<div class="haraimodoshi"><table>{payouts}</table></div>'
    )
    return f'{head}<table class="DbTable resulttable"><tbody>{"".join(runners)}</tbody></table>{payouts_html}'


def past_run_table(
    finish: str = "3", stats: tuple[str, ...] = ("4人", "2:00.1", "35.0", "M")
) -> str:
    rows = [
        f'<ul class="daybaba"><li>5凪原8</li><li>23/12/24</li><li>芝2000</li></ul><p class="cyakuJun">{finish}</p>',
        '<div class="zensoname">テスト特別</div>',
        "".join(f"<span>{stat}</span>" for stat in stats),
        "unread",
        "5-5-4",
        "unread",
        "unread",
        "シロ(0.3)",
    ]
    return f'<table class="zensouTable">{"".join(map(tr, rows))}</table>'


def card_page(*lines: str) -> str:
    return f'<table class="megamoriTable"><tbody>{"".join(lines)}</tbody></table>'


def card_lines() -> list[str]:
    """Return the HTML table rows of a race card with two runners, where horse 1 has one past run."""
    return [
        tr(2, 1, label="枠番"),
        tr(2, 1, label="馬番"),
        tr(
            '<a class="bamei" href="/db/horse/0002">クロ</a>',
            '<a class="bamei" href="/db/horse/0001/">アオ</a>',
            label="馬　名",
        ),
        tr("牝5", "牡4", label="性·齢"),
        tr("<span>9.9</span>", "<span>4.5</span><span>(2)</span>", label="単勝"),
        tr("55.0", "57.0", label="斤量"),
        tr(0, label="斤量"),
        f'<tr class="wide zensou1"><th>前走</th><td class="BeforRaces"></td><td></td><td>{past_run_table()}</td></tr>',
    ]
