"""Tests for file-source streaming jobs: late and duplicate data, restarts, and crash recovery."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from formbook.sinks.monthly import MonthlyTables
from formbook.streaming.crawl_monitor import stream_fetch_health, stream_fetch_log
from formbook.streaming.named_log import stream_named_append
from formbook.streaming.page_ingest import stream_results_ingest
from formbook.streaming.saved_rows import (
    stream_card_result_match,
    stream_jockey_standings,
)
from formbook.streaming.visits import stream_fetch_sessions
from tests.brute_force.values import omit
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.markup import result_page, runner_row
from tests.support.rows import make_capture, make_card_row, result
from tests.support.tables import write_rows

OPENER, SECOND = "202401050601", "202401050602"
PAGE = result_page(runner_row(1), runner_row(2))


class StreamingJobHarness:
    """Writes input files to a data directory and runs a streaming job until it has processed them."""

    def __init__(self, spark, data_dir: Path, job, *columns: str):
        self._run = lambda: job(
            spark, str(data_dir), follow=True, output=f"{data_dir}/out"
        ).select(*columns)
        self._folder = data_dir
        self._numbers = count()

    def deliver(self, **tables: list[dict]) -> list[tuple]:
        for table_name, rows in tables.items():
            write_rows(
                self._folder / f"{table_name}.parquet/{next(self._numbers)}.parquet",
                table_name,
                rows,
            )
        return sorted(self._run().collect())

    def crash(self, *, after_commit: bool, **tables: list[dict]) -> None:
        """Run `deliver` with a failure injected at the first merge, before Spark commits the batch to its checkpoint."""
        original_merge = MonthlyTables.merge

        def failing_merge(*args):
            if after_commit:
                original_merge(*args)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(MonthlyTables, "merge", failing_merge)
            self.deliver(**tables)


def test_results_ingest_includes_meeting_only_while_first_race_has_rows(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, stream_results_ingest, "race_id", "horse_no"
    )
    assert (
        harness.deliver(
            race_pages=[
                make_capture(SECOND, "result", result_page(runner_row(7)), at=10)
            ]
        )
        == []
    )
    harness.crash(
        after_commit=True,
        race_pages=[
            make_capture(OPENER, "result", PAGE),
            make_capture(SECOND, "result", PAGE, at=5),
        ],
    )
    assert harness.deliver() == [(OPENER, 1), (OPENER, 2), (SECOND, 7)]
    assert (
        harness.deliver(
            race_pages=[make_capture(OPENER, "result", "closed for maintenance", at=20)]
        )
        == []
    )


def test_named_append_writes_each_version_once_on_batch_replay(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, stream_named_append, "race_id", "row_count", "distinct_rows"
    )
    assert harness.deliver(race_pages=[make_capture(SECOND, "root", PAGE)]) == []
    harness.crash(after_commit=False, race_pages=[make_capture(OPENER, "root", PAGE)])
    amended_capture = make_capture(
        SECOND, "root", result_page(runner_row(1), runner_row(2, finish="失格"))
    )
    assert harness.deliver(
        race_pages=[make_capture(OPENER, "root", PAGE), amended_capture]
    ) == [(OPENER, 2, 2), (SECOND, 4, 3)]


def test_fetch_health_counts_replayed_and_duplicate_captures_once(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, stream_fetch_health, "captures", "blocked", "alert"
    )
    throttled_capture = make_capture(OPENER, "root", None, status=429)
    harness.crash(after_commit=True, race_pages=[throttled_capture])
    assert harness.deliver(
        race_pages=[throttled_capture, make_capture(OPENER, "root", PAGE)]
    ) == [(2, 1, False)]


def test_late_capture_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, stream_fetch_sessions, "captures", "races", "hasty"
    )
    initial_captures = [
        make_capture(OPENER, "root", None, time_offset)
        for time_offset in (0, 0.5, 1200.5)
    ]
    assert harness.deliver(race_pages=initial_captures) == [(1, 1, 0), (2, 1, 1)]
    assert harness.deliver(
        race_pages=[make_capture(SECOND, "root", None, at=600.5)]
    ) == [(4, 2, 1)]


def test_jockey_standings_retract_superseded_results_and_ignore_stale_loads(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, stream_jockey_standings, "jockey_id", "wins", "last_race_id"
    )
    first_load = [result(OPENER, 1), result(SECOND, 1), result(SECOND, 2)]
    assert harness.deliver(result_rows=first_load) == [
        ("001", 2, SECOND),
        ("002", 0, SECOND),
    ]
    harness.crash(after_commit=True, result_rows=[result(SECOND, 3, load_id=5)])
    remaining_rows = [result(SECOND, 4, load_id=5), result(SECOND, 9, load_id=4)]
    assert harness.deliver(result_rows=remaining_rows) == [
        ("001", 1, OPENER),
        ("003", 0, SECOND),
        ("004", 0, SECOND),
    ]


def test_card_result_match_updates_when_either_input_changes(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, stream_card_result_match, "horse_no", "match_state"
    )
    assert harness.deliver(card_rows=[], result_rows=[result(OPENER, 1)]) == [
        (1, "result_only")
    ]
    assert harness.deliver(card_rows=[make_card_row(OPENER, 1, load_id=9)]) == [
        (1, "matched")
    ]
    assert harness.deliver(
        result_rows=[result(OPENER, 1, horse_no="?", load_id=2)]
    ) == [(1, "card_only")]


def test_fetch_log_deduplicates_across_restarts_with_one_state_row_per_id_range(
    spark, tmp_path
):
    def make_captures(capture_ids):
        return [
            make_capture(
                OPENER,
                "root",
                None,
                key % 7e6 / 1e6,
                capture_id=key,
                status=key % 2 or None,
            )
            for key in capture_ids
        ]

    harness = StreamingJobHarness(spark, tmp_path, stream_fetch_log, "capture_id")
    sparse_ids = [-(2**63), -1, 2**63 - 1]
    assert (
        len(
            harness.deliver(
                race_pages=make_captures(
                    [*range(0, 20_000, 2), *sparse_ids, *[4] * 15_000]
                )
            )
        )
        == 10_003
    )
    all_ids = sorted([*range(20_000), *sparse_ids])
    assert harness.deliver(race_pages=make_captures(all_ids)) == [
        (key,) for key in all_ids
    ]
    logged_rows = collect_dicts(spark.read.parquet(f"{tmp_path}/out/fetch_log"))
    assert_same_rows(logged_rows, (omit(row, "html") for row in make_captures(all_ids)))

    state_rows = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/checkpoint")
        .select("value.groupState.seen")
        .collect()
    )
    assert (
        len(state_rows) == 5 + len(sparse_ids)
        and sum(len(row.seen) for row in state_rows) < 200
    )
