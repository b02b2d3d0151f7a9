"""Compute values once per distinct page layout and join them back to the pages with that layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.relational import (
    BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    alias_columns,
)
from formbook.workspace import materialize_with_metrics


def layout_id(headings: Column | str) -> Column:
    """Hash an array of headings into a fixed-length ID. A null array is treated as empty."""
    return F.sha2(F.coalesce(F.to_json(headings), F.lit("[]")), 256)


def summarise_layouts(pages: DataFrame) -> DataFrame:
    """Return one row per ``layout_id`` with its ``headings``, ``pages`` count, and first and last race IDs."""
    aggregations = alias_columns(
        pages="count(*)", first_race_id="min(race_id)", last_race_id="max(race_id)"
    )
    return pages.groupBy("layout_id").agg(
        F.first("headings").alias("headings"), *aggregations
    )


def with_layout(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join pages to ``layouts`` on ``layout_id``, dropping the layouts' ``pages`` count column.

    The join key is heavily skewed: nearly all pages share one layout, which a shuffle would send to a single task.
    If ``layouts`` is too large to broadcast whole, a layout is broadcast only when its share of the pages is at least
    its share of the broadcast size limit. This bounds the broadcast and leaves only rare layouts to a sort-merge join.
    """
    row_bytes = (
        F.octet_length(F.to_json(F.struct(*layouts.columns))) + ROW_OVERHEAD_BYTES
    )
    layouts, totals = materialize_with_metrics(
        layouts, pages=F.sum("pages"), size=F.zeroifnull(F.sum(row_bytes))
    )
    if totals["size"] <= BROADCAST_BYTES:
        return pages.join(F.broadcast(layouts.drop("pages")), "layout_id")
    is_common = F.col("pages") / totals["pages"] >= row_bytes / BROADCAST_BYTES
    common_layouts = F.broadcast(layouts.where(is_common))
    rare_layouts = layouts.where(~is_common).hint("merge")
    rare_pages = pages.join(common_layouts, "layout_id", "left_anti").join(
        rare_layouts, "layout_id"
    )
    return pages.join(common_layouts, "layout_id").unionByName(rare_pages).drop("pages")
