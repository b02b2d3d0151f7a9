"""Recover payouts that were split or paired with the wrong combination because of markup inside a cell."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import PAYOUTS
from formbook.datasets.payouts import CELLS_PER_BET, select_payout_table, parse_bets
from formbook.functions.arrays import chunk_cells, evaluate_once
from formbook.functions.numbers import clean_money, parse_integer
from formbook.functions.text import tokens
from formbook.operators.alignment import align_payouts
from formbook.operators.elements import TAG, Find, record
from formbook.operators.extraction import (
    extract,
    select_current_pages,
    explode_text_rows,
)
from formbook.operators.relational import alias_columns
from formbook.session import run_concurrently
from formbook.sinks.tables import write_table, write_yearly_table
from formbook.sources.archive import RaceRange, scan_archive
from formbook.workspace import materialize, resolve_output_folder

_CELL_TEXT_COLUMNS = ("combination_cell", "price_cell")


def _zip_cell_lines(cells: Column) -> Column:
    """Zip a bet's combinations and prices by position. If their counts differ, add both cells' raw text to every pair."""
    bet_type_lines, combination_lines, price_lines = (
        cells[i]["lines"] for i in range(CELLS_PER_BET)
    )
    token_cols = alias_columns(
        combinations=tokens(combination_lines),
        prices=tokens(
            F.flatten(F.transform(price_lines, lambda line: F.split(line, "(?<=円)")))
        ),
    )

    def zip_payouts(bet: Column) -> Column:
        has_length_mismatch = F.size(bet["combinations"]) != F.size(bet["prices"])
        cell_texts = dict(
            zip(
                _CELL_TEXT_COLUMNS,
                (
                    F.when(has_length_mismatch, F.array_join(lines, "\n"))
                    for lines in (combination_lines, price_lines)
                ),
            )
        )

        def build_payout(combination: Column, price: Column) -> Column:
            payout_cols = alias_columns(
                bet_type=F.array_join(bet_type_lines, ""),
                combination=combination,
                payout_yen=clean_money(price),
            )
            return F.struct(*payout_cols, *alias_columns(**cell_texts))

        return F.zip_with(bet["combinations"], bet["prices"], build_payout)

    return evaluate_once(F.struct(*token_cols), zip_payouts)


def _parse_payout_lines(table: Column) -> Column:
    bet_chunks = F.flatten(
        F.transform(table, lambda cells: chunk_cells(cells, CELLS_PER_BET))
    )
    return F.flatten(
        F.transform(
            F.filter(bet_chunks, lambda cells: F.array_contains(cells["tag"], "td")),
            _zip_cell_lines,
        )
    )


# Payout dataset that splits values only on line breaks or a price's 円 suffix. The bet type may be a header cell.
LINE_BASED_PAYOUTS = replace(
    PAYOUTS,
    name="lined_payouts",
    selection=select_payout_table(
        Find(("td", "th")).every(record(tag=TAG, lines=Find("br").split()))
    ),
    read_rows=_parse_payout_lines,
)


def _typed_payout_columns(row: Column) -> list[Column]:
    amount = parse_integer(row["payout_yen"], "bigint")
    return alias_columns(
        bet_type=row["bet_type"], combination=row["combination"], payout_yen=amount
    )


def recover_payouts(captures_df: DataFrame, output: str | None = None) -> DataFrame:
    """Parse payouts line by line and classify each against the standard parser's output for the same page."""

    def classify_payouts(standard_payouts: Column) -> Column:
        def with_verdict(row: Column) -> Column:
            verdict = (
                F.when(row["price_cell"].isNotNull(), "ambiguous")
                .when(
                    F.array_contains(
                        standard_payouts, F.struct(*_typed_payout_columns(row))
                    ),
                    "same",
                )
                .otherwise("recovered")
            )
            return F.struct(
                *_typed_payout_columns(row),
                *alias_columns(
                    verdict=verdict, **{name: row[name] for name in _CELL_TEXT_COLUMNS}
                ),
            )

        return F.transform(LINE_BASED_PAYOUTS.name, with_verdict)

    pages_df = extract(captures_df, PAYOUTS, LINE_BASED_PAYOUTS, output=output)
    classified_payouts = evaluate_once(
        F.transform(PAYOUTS.name, lambda row: F.struct(*_typed_payout_columns(row))),
        classify_payouts,
    )
    return explode_text_rows(
        pages_df.withColumn(LINE_BASED_PAYOUTS.name, classified_payouts),
        LINE_BASED_PAYOUTS,
    )


def payout_pair_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract payouts so that markup inside a value neither splits it nor misaligns subsequent pairs.

    A row is ``ambiguous`` if its bet has different numbers of combinations and prices, ``same`` if it matches a
    :func:`race_payouts` row, and ``recovered`` otherwise. Ambiguous rows are written to ``quarantine`` with their
    raw cell text, and the rest to ``payouts``, partitioned by year.
    """
    output_dir = resolve_output_folder(spark, output)
    classified_df = materialize(
        recover_payouts(
            scan_archive(spark, data_dir, RaceRange.of(year), PAYOUTS.kind), output_dir
        )
    )
    is_ambiguous = F.col("verdict") == "ambiguous"
    payouts_df = classified_df.drop(*_CELL_TEXT_COLUMNS)
    run_concurrently(
        spark,
        lambda: write_yearly_table(
            payouts_df.where(~is_ambiguous), f"{output_dir}/{PAYOUTS.name}"
        ),
        lambda: write_table(
            classified_df.where(is_ambiguous), f"{output_dir}/quarantine"
        ),
    )
    return payouts_df


def payout_token_alignment(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Align each bet's combinations and prices by token format, for pages with no line breaks between values.

    Merges as few tokens as possible to get equal numbers of well-formed combinations and prices, giving a ``state``
    of ``as_printed`` or ``rejoined``. A bet is ``ambiguous`` if it has multiple such alignments and ``unreadable`` if
    it has none; both cases produce one row with a null pair. Unopened meetings are not masked.
    """
    captures_df = scan_archive(spark, data_dir, RaceRange.of(year), PAYOUTS.kind)
    pages_df = select_current_pages(captures_df, PAYOUTS, output=output)
    bets_df = pages_df.select(
        "race_id", F.posexplode(parse_bets(F.col(PAYOUTS.name))).alias("bet_at", "bet")
    )
    alignment = align_payouts(
        *(F.col("bet")[name] for name in ("bet_type", "combinations", "prices"))
    )
    output_cols = alias_columns(
        bet_no="bet_at + 1",
        pair_no="pair_at + 1",
        bet_type="bet.bet_type",
        combination="pair.combination",
        payout_yen=parse_integer(clean_money("pair.price"), "bigint"),
        state="aligned.state",
    )
    pairs_df = bets_df.withColumn("aligned", alignment).selectExpr(
        "*", "posexplode_outer(aligned.pairs) AS (pair_at, pair)"
    )
    return pairs_df.select("race_id", *output_cols)
