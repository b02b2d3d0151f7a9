"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema, regardless of column names. Every stage treats null text as an empty string,
processes text without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook.llm.corpus import shuffles_released
from formbook.llm.exact_dedup import drop_exact_duplicates
from formbook.llm.piece_tokenizer import encode_documents, load_tokenizer
from formbook.llm.queries import (
    MIX_SETTINGS,
    NEAR_DUPLICATE_SETTINGS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_toxicity_model,
)
from formbook.llm.simhash_dedup import drop_near_duplicates
from formbook.llm.source_mixing import mix_sources
from formbook.llm.toxicity import drop_toxic
from formbook.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic, on text alone, by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace and keeping one row with the smallest id. Null ids are dropped."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per cluster of SimHash near-duplicates. Null ids are dropped."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_SETTINGS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target.

    Upsampled rows keep their id. Duplicate input rows count as one document, and null ids are dropped.
    """
    return mix_sources(docs, **MIX_SETTINGS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` for every row, including duplicates."""
    return encode_documents(docs, load_tokenizer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    with shuffles_released(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
