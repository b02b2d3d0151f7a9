"""Operators that prepare text corpora for language model training. See this package's README.md for the full list."""

from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)
