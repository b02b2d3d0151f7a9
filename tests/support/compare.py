"""Compare tables as multisets of rows, ignoring row order."""

from collections import defaultdict
from collections.abc import Iterable
from math import isclose

from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def _split_exact_and_float_values(row: dict) -> tuple[tuple, list[float]]:
    sorted_items = sorted(row.items())
    exact_key = tuple(
        (name, float if isinstance(value, float) else _to_hashable(value))
        for name, value in sorted_items
    )
    return exact_key, [value for _, value in sorted_items if isinstance(value, float)]


def _to_hashable(value: object) -> object:
    return repr(value) if isinstance(value, list | dict) else value


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, comparing floats within ``tolerance``."""
    unmatched = defaultdict(list)
    for row in expected:
        exact_key, floats = _split_exact_and_float_values(row)
        unmatched[exact_key].append((floats, row))

    unexpected = []
    for row in actual:
        exact_key, floats = _split_exact_and_float_values(row)
        for i, (expected_floats, _) in enumerate(unmatched[exact_key]):
            if all(
                isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                for a, b in zip(floats, expected_floats)
            ):
                del unmatched[exact_key][i]
                break
        else:
            unexpected.append(row)
    missing = [row for rows in unmatched.values() for _, row in rows]
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=_row_label)[:2]}\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=_row_label)[:2]}"
        )


def _row_label(row: dict) -> str:
    return str([row.get("race_id"), *sorted(row.items())])
