"""Filter and deduplicate the capture archive to get the current page for each URL.

A capture is a single fetch of a URL. A URL's current page is its latest accepted capture, regardless of
content, so a later failed fetch never replaces a page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.keys import PAGE_NAMES, parse_page_url
from formbook.operators.addresses import ADDRESS, filter_by_address
from formbook.operators.membership import certainly_not_among, probably_among
from formbook.operators.relational import (
    alias_columns,
    is_broadcastable,
    deduplicate_by_id,
)
from formbook.workspace import materialize_with_count


def is_accepted() -> Column:
    """Return whether a fetch succeeded: status 200 for root pages, any non-error status for other pages."""
    return F.expr(
        "coalesce(if(kind = 'root', status = 200, status NOT BETWEEN 400 AND 599), false)"
    )


def page_digest() -> Column:
    """Hash a capture's full HTML so that versions can be compared without shuffling page content."""
    return F.expr("sha2(coalesce(html, ''), 256)")


def label_captures(captures: DataFrame) -> DataFrame:
    """Add the ``kind``, ``race_id`` and ``accepted`` columns to each capture."""
    return captures.withColumns(parse_page_url()).withColumn("accepted", is_accepted())


def filter_race_captures(captures: DataFrame, *kinds: str) -> DataFrame:
    """Label captures and filter to race URLs of the given kinds (all kinds by default).

    If the archive is partitioned by ``kind``, the other partitions are pruned.
    """
    kind_filter = F.col("kind").isin(*kinds or PAGE_NAMES)
    return label_captures(
        captures.where(kind_filter) if "kind" in captures.columns else captures
    ).where(kind_filter)


def get_latest_accepted_ids(labelled_df: DataFrame, *page_key: str) -> DataFrame:
    """Return the latest accepted ``capture_id`` for each page, ordered by fetch time and then ID."""
    latest_id = alias_columns(
        capture_id="max_by(capture_id, struct(fetched_at, capture_id))"
    )
    return labelled_df.where("accepted").groupBy(*page_key).agg(*latest_id)


def get_current_pages(labelled_df: DataFrame) -> DataFrame:
    """Return the current page for each URL. Pages are shuffled no more than in :func:`fetch_captures`."""
    accepted_df = labelled_df.where("accepted")
    if ADDRESS in accepted_df.columns:
        latest_address = F.max_by(
            ADDRESS, F.struct("fetched_at", "capture_id", ADDRESS)
        ).alias(ADDRESS)
        if (
            pages := filter_by_address(
                accepted_df, accepted_df.groupBy("url").agg(latest_address)
            )
        ) is not None:
            return pages
    return _fetch_by_id(
        accepted_df.drop(ADDRESS), get_latest_accepted_ids(labelled_df, "url")
    )


def _get_first_addresses(captures: DataFrame) -> DataFrame:
    return captures.groupBy("capture_id").agg(F.min(ADDRESS).alias(ADDRESS))


def fetch_captures(captures: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the deduplicated captures whose ``capture_id`` is in ``selected_ids``, ready for parsing.

    File-backed captures are filtered by address, without shuffling pages. Other captures, and those in files too
    large for address filtering, are joined by ID, which shuffles the selected pages once.
    """
    if ADDRESS in captures.columns:
        addresses = _get_first_addresses(captures).join(
            selected_ids.select("capture_id"), "capture_id", "left_semi"
        )
        if (pages := filter_by_address(captures, addresses)) is not None:
            return pages
    return _fetch_by_id(captures.drop(ADDRESS), selected_ids)


def _fetch_by_id(captures: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Drop superseded pages at scan time, using a broadcast semi-join if the IDs fit and a Bloom filter otherwise."""
    ids, id_count = materialize_with_count(selected_ids.select("capture_id"))
    if is_broadcastable(id_count):
        return deduplicate_by_id(
            captures.join(F.broadcast(ids), "capture_id", "left_semi"), "capture_id"
        )
    # Deduplication and the exact join share a single shuffle.
    candidates_df = deduplicate_by_id(
        probably_among(captures, "capture_id", ids, id_count), "capture_id"
    )
    return candidates_df.join(ids.hint("merge"), "capture_id", "left_semi")


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate captures by address where possible, and otherwise by shuffling only the duplicates."""
    if (
        ADDRESS in captures.columns
        and (pages := filter_by_address(captures, _get_first_addresses(captures)))
        is not None
    ):
        return pages
    captures = captures.drop(ADDRESS)
    duplicate_ids, id_count = materialize_with_count(
        captures.groupBy("capture_id").count().where("count > 1").drop("count")
    )
    if is_broadcastable(id_count):
        unique_df, duplicates_df = (
            captures.join(F.broadcast(duplicate_ids), "capture_id", how)
            for how in ("left_anti", "left_semi")
        )
    else:
        unique_df, duplicates_df = (
            filter_fn(captures, "capture_id", duplicate_ids, id_count)
            for filter_fn in (certainly_not_among, probably_among)
        )
    return unique_df.unionByName(deduplicate_by_id(duplicates_df, "capture_id"))


def summarise_fetch_history(labelled_df: DataFrame) -> DataFrame:
    """Return each URL's attempt count, success flag, and latest status and fetch time, without reading page content."""
    fetches = labelled_df.select(
        "url", "kind", "race_id", "capture_id", "fetched_at", "status", "accepted"
    )
    aggregations = alias_columns(
        attempts="count(*)",
        fetched="bool_or(accepted)",
        last_status="max_by(status, struct(fetched_at, capture_id))",
        last_fetched_at="max(fetched_at)",
    )
    return fetches.distinct().groupBy("url", "kind", "race_id").agg(*aggregations)
