"""Tokenise pages into flat arrays. This is the only extraction step that needs Python.

A page's elements are indexed in document order, with the page itself at index 0. Text nodes are also indexed in
document order. Array length is bounded by the number of tags in the page, regardless of nesting.
"""

from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from formbook.functions.text import WHITESPACE
from formbook.operators.markup import Outline
from formbook.session import limit_arrow_batches, register_pickle_by_value

register_pickle_by_value(__name__)

ANY_TAG = ()
# Batches with more HTML than this are split before parsing.
MAX_OUTLINE_BYTES = 4 << 20
_STRING_ARRAYS = ("tags", "attribute", "texts", "tokens")


class _OutlineFlattener:
    """Splits the outline of a batch of pages into per-page arrays."""

    def __init__(self, outline: Outline):
        self._outline = outline
        is_element = np.zeros(len(outline.ends), bool)
        is_element[outline.pages] = is_element[outline.elements()] = True
        self._elements = np.flatnonzero(is_element)
        self._ranks = np.cumsum(is_element, dtype=np.int32) - 1
        self._offsets = np.append(self._ranks[outline.pages], len(self._elements))

    def _by_page(
        self, positions: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(positions.searchsorted(self._outline.pages), len(values)), values
        )

    def _within_page(
        self, values: np.ndarray, page_start_values: np.ndarray
    ) -> pa.Array:
        relative = values - np.repeat(page_start_values, np.diff(self._offsets))
        return pa.ListArray.from_arrays(self._offsets, relative.astype(np.int32))

    def _texts_before(self, positions: np.ndarray) -> pa.Array:
        nodes = self._outline.text_positions
        return self._within_page(
            nodes.searchsorted(positions), nodes.searchsorted(self._outline.pages)
        )

    def tags(self) -> pa.Array:
        return self._by_page(self._elements, self._outline.names(self._elements))

    def attribute(self, name: str) -> pa.Array:
        return self._by_page(
            self._elements, self._outline.attribute(self._elements, name)
        )

    def texts(self) -> pa.Array:
        return self._by_page(
            self._outline.text_positions,
            self._outline.texts(self._outline.text_positions),
        )

    def tokens(self) -> pa.Array:
        nodes = self.texts()
        return pa.ListArray.from_arrays(
            nodes.offsets, pc.utf8_trim(nodes.values, WHITESPACE)
        )

    def text_starts(self) -> pa.Array:
        return self._texts_before(self._elements)

    def text_ends(self) -> pa.Array:
        return self._texts_before(self._outline.ends[self._elements])

    def last_inside(self) -> pa.Array:
        last_positions = np.maximum(
            self._outline.ends[self._elements] - 1, self._elements
        )
        return self._within_page(self._ranks[last_positions], self._offsets[:-1])

    def depths(self, tags: tuple[str, ...]) -> pa.Array:
        depths = self._outline.depths(self._outline.elements(tags))
        return self._by_page(self._elements, depths[self._elements].astype(np.int32))

    def tagged(self, tags: tuple[str, ...]) -> pa.Array:
        matches = self._outline.elements(tags)
        indices = (
            self._ranks[matches]
            - self._offsets[self._outline.pages.searchsorted(matches) - 1]
        )
        return self._by_page(matches, indices.astype(np.int32))

    def tagged_so_far(self, tags: tuple[str, ...]) -> pa.Array:
        running_counts = np.bincount(
            self._ranks[self._outline.elements(tags)], minlength=len(self._elements)
        ).cumsum()
        return self._within_page(running_counts, running_counts[self._offsets[:-1]])


def _flatten_batch(
    batch: pa.RecordBatch, columns: Mapping[tuple, str], error: str | None = None
) -> pa.RecordBatch:
    flattener = _OutlineFlattener(
        Outline(pa.array([""] * len(batch)) if error else batch["html"])
    )
    for (array_name, *args), column in columns.items():
        batch = batch.append_column(column, getattr(flattener, array_name)(*args))
    return batch.append_column(
        "page_error", pa.array([error] * len(batch), pa.string())
    ).drop_columns("html")


def _tokenise_batch(
    batch: pa.RecordBatch, columns: Mapping[tuple, str]
) -> Iterator[pa.RecordBatch]:
    """Flatten a batch, recursively halving it if it is too large or contains a page that fails to parse.

    Out-of-memory errors are not recorded as page errors. They fail the task so that Spark retries it.
    """
    if len(batch) == 1 or batch["html"].nbytes <= MAX_OUTLINE_BYTES:
        try:
            return iter([_flatten_batch(batch, columns)])
        except ValueError as error:
            if len(batch) == 1:
                return iter([_flatten_batch(batch, columns, repr(error))])
    halves = batch[: len(batch) // 2], batch[len(batch) // 2 :]
    return (part for half in halves for part in _tokenise_batch(half, columns))


class PageArrays:
    """Assigns a column name to each array that an expression requests, and computes only those arrays."""

    def __init__(self) -> None:
        self._columns: dict[tuple, str] = {}
        self._variables = count()

    def _column(self, *array_spec: object) -> str:
        return self._columns.setdefault(
            array_spec, f"_{array_spec[0]}_{len(self._columns)}"
        )

    def variable(self) -> str:
        """Return a unique name for a lambda variable."""
        return f"_at_{next(self._variables)}"

    def tags(self) -> str:
        """Return the column holding each element's lower-case tag name."""
        return self._column("tags")

    def attribute(self, name: str) -> str:
        """Return the column holding each element's value for attribute ``name``."""
        return self._column("attribute", name)

    def texts(self) -> str:
        """Return the column holding the text nodes."""
        return self._column("texts")

    def tokens(self) -> str:
        """Return the column holding the text nodes with surrounding whitespace trimmed."""
        return self._column("tokens")

    def text_starts(self) -> str:
        """Return the column holding the number of text nodes before each element's start."""
        return self._column("text_starts")

    def text_ends(self) -> str:
        """Return the column holding the number of text nodes before each element's end."""
        return self._column("text_ends")

    def last_inside(self) -> str:
        """Return the column holding the index of each element's last descendant, or its own index if it has none."""
        return self._column("last_inside")

    def depths(self, tags: tuple[str, ...]) -> str:
        """Return the column holding each element's number of ancestors matching ``tags``."""
        return self._column("depths", tags)

    def tagged(self, tags: tuple[str, ...]) -> str:
        """Return the column holding the indices of the elements matching ``tags``."""
        return self._column("tagged", tags)

    def tagged_so_far(self, tags: tuple[str, ...]) -> str:
        """Return the column holding the count of elements matching ``tags``, up to and including each element."""
        return self._column("tagged_so_far", tags)

    def tokenise(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with the requested array columns and ``page_error``."""
        limit_arrow_batches(pages.sparkSession)
        columns = dict(self._columns)

        def tokenise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _tokenise_batch(batch, columns)

        array_fields = [
            StructField(
                column,
                ArrayType(
                    StringType() if array_name in _STRING_ARRAYS else IntegerType()
                ),
            )
            for (array_name, *_), column in columns.items()
        ]
        schema = StructType(
            [
                *pages.drop("html").schema,
                *array_fields,
                StructField("page_error", StringType()),
            ]
        )
        return pages.mapInArrow(tokenise_batches, schema)
