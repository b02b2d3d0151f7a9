"""Split a long load into checkpointed steps, so an interruption loses at most one step of work."""

from collections.abc import Iterator, Mapping
from datetime import date

# Each step scans the archive once, so months with few pages are batched into one step.
PAGES_PER_STEP = 1_000_000
# The first year is checkpointed on its own; the year limit per step grows by this factor each time it is hit.
STEP_GROWTH_FACTOR = 8


def group_months_into_steps(
    page_counts: Mapping[date, int], pages_per_step: int
) -> Iterator[list[date]]:
    """Group consecutive months into steps, ending a step at ``pages_per_step`` pages or at its year limit.

    Each step has a fixed overhead, so the year limit grows geometrically. For sparse data, this keeps the
    number of steps logarithmic in the number of years.
    """
    step, step_pages, max_years = [], 0, 1
    for month, count in page_counts.items():
        if len({m.year for m in (*step, month)}) > max_years:
            yield step
            step, step_pages, max_years = [], 0, max_years * STEP_GROWTH_FACTOR
        step.append(month)
        step_pages += count
        if step_pages >= pages_per_step:
            yield step
            step, step_pages = [], 0
    if step:
        yield step
