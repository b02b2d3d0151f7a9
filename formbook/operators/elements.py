"""Extract elements from an HTML column into nested columns.

Python only tokenises the HTML into the flat arrays defined in ``page_arrays``. Each selection is a Spark expression
over those arrays. Elements are indexed in document order, so an element's descendants form a contiguous slice, and
first, nth, child and class selectors are slices and filters of it.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.elements import class_pattern
from formbook.functions.text import WHITESPACE
from formbook.operators.page_arrays import ANY_TAG, PageArrays


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ElementExtractor:
    """Extracts a value from an element. ``sql`` builds the SQL expression from a page's arrays and the element index."""

    sql: Callable[[PageArrays, str], str]


def attribute(name: str) -> ElementExtractor:
    """Extract an attribute value, or null if the element does not have the attribute."""
    return ElementExtractor(lambda page, element: f"{page.attribute(name)}[{element}]")


def record(**fields: ElementExtractor) -> ElementExtractor:
    """Extract several fields from the same element as a struct."""

    def build_sql(page: PageArrays, element: str) -> str:
        struct_args = (
            f"{_sql_literal(name)}, {field.sql(page, element)}"
            for name, field in fields.items()
        )
        return f"named_struct({', '.join(struct_args)})"

    return ElementExtractor(build_sql)


def _slice_sql(values: str, start: str, end: str) -> str:
    return f"slice({values}, {start} + 1, {end} - {start})"


def _text_range(page: PageArrays, element: str) -> tuple[str, str]:
    return f"{page.text_starts()}[{element}]", f"{page.text_ends()}[{element}]"


def _joined_text_extractor(
    get_nodes: Callable[[PageArrays], str], sql_template: str
) -> ElementExtractor:
    """Concatenate an element's text nodes and apply ``sql_template``. The common single-node case uses its token directly."""

    def build_sql(page: PageArrays, element: str) -> str:
        start, end = _text_range(page, element)
        joined = sql_template.format(
            f"concat_ws('', {_slice_sql(get_nodes(page), start, end)})"
        )
        return f"if({end} - {start} = 1, {page.tokens()}[{start}], {joined})"

    return ElementExtractor(build_sql)


# TEXT_NODES returns all descendant text nodes. TEXT joins and then strips them; COMPACT_TEXT strips and then joins them.
# For <b>3</b> <b>2</b>, TEXT is "3 2" and COMPACT_TEXT is "32".
TEXT_NODES = ElementExtractor(
    lambda page, element: _slice_sql(page.texts(), *_text_range(page, element))
)
TEXT = _joined_text_extractor(
    PageArrays.texts, f"btrim({{}}, {_sql_literal(WHITESPACE)})"
)
COMPACT_TEXT = _joined_text_extractor(PageArrays.tokens, "{}")
TAG = ElementExtractor(lambda page, element: f"{page.tags()}[{element}]")
HREF = attribute("href")
CLASS = attribute("class")


def _extract_each_sql(
    page: PageArrays, elements: str, extractor: ElementExtractor
) -> str:
    element = page.variable()
    return f"transform({elements}, {element} -> {extractor.sql(page, element)})"


def _extract_one_sql(
    page: PageArrays, elements: str, extractor: ElementExtractor
) -> str:
    return f"get({_extract_each_sql(page, elements, extractor)}, 0)"


class Find:
    """Selector for descendant elements, in document order, that have any of ``tags`` and all of ``classes``.

    Searches at any depth unless ``children`` is set, and never descends into a ``not_within`` tag.
    If ``holding`` is given, an element matches only if it has a descendant matching that selector.
    For example, ``Find("table", "prices").first(Find("td").every(TEXT))`` extracts the cells of one table.
    """

    def __init__(
        self,
        tags: str | tuple[str, ...],
        *classes: str,
        children: bool = False,
        not_within: str | None = None,
        holding: "Find | None" = None,
    ):
        self._tags = tuple(map(str.lower, [tags] if isinstance(tags, str) else tags))
        self._classes, self._holding = classes, holding
        self._barriers = ANY_TAG if children else (not_within,) if not_within else None

    def _tests(self, page: PageArrays, scope: str, match: str) -> Iterator[str]:
        if self._barriers is not None:
            # A match must be nested in the same number of barrier tags as the scope's first child.
            yield f"{page.depths(self._barriers)}[{match}] = {page.depths(self._barriers)}[{scope} + 1]"
        for class_name in self._classes:
            class_attr = CLASS.sql(page, match)
            yield f"({class_attr} = {_sql_literal(class_name)} OR {class_attr} RLIKE {_sql_literal(class_pattern(class_name))})"
        if self._holding:
            yield f"{self._holding.count().sql(page, match)} > 0"

    def _matches(
        self, page: PageArrays, scope: str, offset: int = 0, limit: int | None = None
    ) -> str:
        candidates = page.tagged(self._tags)
        cumulative_counts = page.tagged_so_far(self._tags)
        match = page.variable()
        start = f"{cumulative_counts}[{scope}]"
        end = f"{cumulative_counts}[{page.last_inside()}[{scope}]]"
        if predicate := " AND ".join(self._tests(page, scope, match)):
            filtered = (
                f"filter({_slice_sql(candidates, start, end)}, {match} -> {predicate})"
            )
            return (
                filtered
                if limit is None
                else f"slice({filtered}, {offset + 1}, {limit})"
            )
        if limit is None:
            return _slice_sql(candidates, start, end)
        return f"slice({candidates}, {start} + {offset + 1}, greatest(0, least({limit}, {end} - {start} - {offset})))"

    def count(self) -> ElementExtractor:
        """Count the matches without extracting their values."""
        return ElementExtractor(
            lambda page, scope: f"size({self._matches(page, scope)})"
        )

    def every(
        self, extractor: ElementExtractor, limit: int | None = None
    ) -> ElementExtractor:
        """Apply ``extractor`` to all matches, or only the first ``limit``, and return an array."""
        return ElementExtractor(
            lambda page, scope: _extract_each_sql(
                page, self._matches(page, scope, 0, limit), extractor
            )
        )

    def nth(self, position: int, extractor: ElementExtractor) -> ElementExtractor:
        """Apply ``extractor`` to the match at the 1-based ``position``, or return null if there is none."""
        return ElementExtractor(
            lambda page, scope: _extract_one_sql(
                page, self._matches(page, scope, position - 1, 1), extractor
            )
        )

    def first(self, extractor: ElementExtractor) -> ElementExtractor:
        """Apply ``extractor`` to the first match, or return null if there is none."""
        return self.nth(1, extractor)

    def first_or_self(self, extractor: ElementExtractor) -> ElementExtractor:
        """Apply ``extractor`` to the first match, falling back to the element being searched."""

        def build_sql(page: PageArrays, scope: str) -> str:
            return _extract_one_sql(
                page,
                f"array(coalesce(get({self._matches(page, scope, 0, 1)}, 0), {scope}))",
                extractor,
            )

        return ElementExtractor(build_sql)

    def split(self) -> ElementExtractor:
        """Split the compact text of the element being searched into an array at the start of each match."""

        def build_sql(page: PageArrays, scope: str) -> str:
            split_points = self.every(
                ElementExtractor(lambda _, match: _text_range(page, match)[0])
            ).sql(page, scope)
            (text_start, text_end), start, end = (
                _text_range(page, scope),
                page.variable(),
                page.variable(),
            )
            segment = f"concat_ws('', {_slice_sql(page.tokens(), start, end)})"
            return f"zip_with(array({text_start}) || {split_points}, {split_points} || array({text_end}), ({start}, {end}) -> {segment})"

        return ElementExtractor(build_sql)


def select_elements(
    pages: DataFrame,
    selections: Mapping[str, ElementExtractor],
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace ``html`` with one column per selection, tokenising each page once.

    A selection listed in ``only_where`` is null for pages that fail its condition. Null HTML is treated
    as an empty page. If tokenisation fails, the selections are null and ``page_error`` holds the reason,
    which ``materialize_parsed_pages`` reports. There is no limit on page size or selection size.
    Predicate pushdown and column pruning do not cross this step, so filter and project ``pages`` first.
    """
    page, selected_cols = PageArrays(), []
    for name, selection in selections.items():
        should_extract = (only_where or {}).get(name, F.lit(True)) & F.isnull(
            "page_error"
        )
        selected_cols.append(
            F.when(should_extract, F.expr(selection.sql(page, "0"))).alias(name)
        )
    return page.tokenise(pages).select(
        *pages.drop("html").columns, *selected_cols, "page_error"
    )
