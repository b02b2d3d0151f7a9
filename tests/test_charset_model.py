"""Tests for the charset model on held-out sample captures and synthetic bodies with ambiguous encodings."""

import codecs
import re
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formbook.operators.charset_model import CharsetModel
from formbook.plans.extraction.raw_pages import decode_pages
from formbook.plans.models.charsets import charset_guess_model
from tests.brute_force import page_jobs
from tests.brute_force.values import deduplicate_by
from tests.support.rows import FIRST_GENERATED_ID, make_raw_capture
from tests.support.tables import write_tables

CHARSETS = ["utf-8", "euc-jp", "shift_jis"]
NAMES = "アオゾラ シンザン ハナノウタ ゴールデン サクラノマイ キタノボシ 競馬の結果 払戻金 騎手 調教師 出馬一欄".split()


def valid_in(body: bytes) -> list[str]:
    return [charset for charset in CHARSETS if page_jobs.is_valid(body, charset)]


@pytest.fixture(scope="module")
def run(runs):
    return runs[charset_guess_model]


@pytest.fixture(scope="module")
def guess(spark, run):
    model = CharsetModel.load(spark, str(run.output / "charset_model"))

    def predict_charsets(bodies: list[bytes]) -> list[tuple]:
        df = spark.createDataFrame(pa.table({"at": range(len(bodies)), "body": bodies}))
        return [
            tuple(prediction)
            for _, prediction in sorted(
                df.select("at", model.guess(F.col("body"))).collect()
            )
        ]

    return predict_charsets


@pytest.fixture(scope="module")
def captures(tables):
    decoded = {row["capture_id"]: row for row in page_jobs.decode_pages(tables)}
    return {
        row["capture_id"]: row
        | {"declared": page["charset"] if page["basis"] in ("bom", "meta") else None}
        for row in deduplicate_by(tables["raw_captures"], "capture_id")
        if row["body"] and (page := decoded[row["capture_id"]])
    }


def test_predicts_all_bodies_and_trains_only_on_declared_charsets_before_cutoff(
    run, captures
):
    expected = [
        (
            capture_id,
            row["declared"],
            not row["declared"] or row["fetched_at"].date() >= date(2026, 2, 9),
        )
        for capture_id, row in sorted(captures.items())
    ]
    assert (
        sorted(
            (row["capture_id"], row["declared_charset"], row["held_out"])
            for row in run.rows
        )
        == expected
    )
    assert all(
        row["guessed_charset"] in CHARSETS and 1 / 3 <= row["confidence"] <= 1
        for row in run.rows
    )


def test_held_out_accuracy_meets_threshold_and_is_reported(run, captures):
    correct_by_id = {}
    for row in run.rows:
        capture = captures[row["capture_id"]]
        labels = (
            [capture["declared"]] if capture["declared"] else valid_in(capture["body"])
        )
        if row["held_out"] and len(labels) == 1:
            correct_by_id[row["capture_id"]] = labels == [row["guessed_charset"]]
    sample_outcomes = [
        is_correct
        for capture_id, is_correct in correct_by_id.items()
        if capture_id < FIRST_GENERATED_ID
    ]
    assert len(sample_outcomes) > 20 and sum(sample_outcomes) >= 0.97 * len(
        sample_outcomes
    )
    report = {row["valid_in"]: row for row in run.stored("reports/charset_accuracy")}
    validity_counts = Counter(
        ("none", "one", "several", "several")[
            len(valid_in(captures[capture_id]["body"]))
        ]
        for capture_id in correct_by_id
    )
    assert Counter(
        {name: row["judged"] for name, row in report.items()}
    ) == validity_counts + Counter({None: len(correct_by_id)})
    assert report[None]["accuracy"] == pytest.approx(
        sum(correct_by_id.values()) / len(correct_by_id)
    )


def test_predictions_ignore_charset_declarations(guess, captures):
    bodies = [row["body"] for row in captures.values()]
    stripped = [
        re.sub(rb"(?i)<meta[^>]*charset[^>]*>", b"", body.removeprefix(codecs.BOM_UTF8))
        for body in bodies
    ]
    assert stripped != bodies and guess(stripped) == guess(bodies)
    assert guess([b"<meta charset=euc-jp>plain", codecs.BOM_UTF8, None]) == [
        ("utf-8", 1),
        ("utf-8", 1),
        (None, None),
    ]


def test_classifies_bodies_valid_in_multiple_or_no_charsets(guess):
    pages = [
        (f"<td>{first}</td><td>{second}</td>", charset)
        for first in NAMES
        for second in NAMES
        for charset in CHARSETS
    ]
    encoded = [(page.encode(charset), charset) for page, charset in pages]
    ambiguous = [
        (body, charset) for body, charset in encoded if len(valid_in(body)) > 1
    ]
    for bodies, labels in (
        zip(*ambiguous),
        zip(*((b"\xff" + body, charset) for body, charset in encoded)),
    ):
        correct = [
            predicted == label for (predicted, _), label in zip(guess(bodies), labels)
        ]
        assert len(correct) >= 20 and sum(correct) >= 0.97 * len(correct)


def test_decoding_uses_model_only_when_enabled_and_charset_is_undeclared(
    spark, run, tmp_path
):
    text = "、".join(NAMES)
    bodies = [text.encode("shift_jis") + b"\xff", b"<meta charset=euc-jp>plain", b""]
    data_dir = write_tables(
        tmp_path,
        raw_captures=[make_raw_capture("202401050601", body) for body in bodies],
    ).data_dir
    assert [row.basis for row in sorted(decode_pages(spark, data_dir).collect())] == [
        "fallback",
        "meta",
        "empty",
    ]
    decoded = sorted(
        decode_pages(
            spark, data_dir, charset_model=str(run.output / "charset_model")
        ).collect()
    )
    assert [row[2:4] for row in decoded] == [
        ("model", "shift_jis"),
        ("meta", "euc-jp"),
        ("empty", None),
    ]
    assert decoded[0].html == f"{text}\N{REPLACEMENT CHARACTER}" and decoded[0].damaged
