"""Definitions of the four datasets: how each is located in a page and parsed into rows."""

from formbook.datasets.cards import CARDS, COUNTED_CARDS
from formbook.datasets.dataset import Dataset
from formbook.datasets.finishing_tables import NAMED_RESULTS, RESULTS
from formbook.datasets.payouts import PAYOUTS

DATASETS = {
    dataset.name: dataset for dataset in (NAMED_RESULTS, RESULTS, PAYOUTS, CARDS)
}
# The same datasets with count-only cards, for jobs that need only the number of card rows.
COUNTED_DATASETS = (NAMED_RESULTS, RESULTS, PAYOUTS, COUNTED_CARDS)


def get_dataset(name: str) -> Dataset:
    """Look up a dataset by name.

    Raises:
        ValueError: If the name is unknown.
    """
    if name not in DATASETS:
        raise ValueError(f"a dataset is one of {list(DATASETS)}, not {name!r}")
    return DATASETS[name]
