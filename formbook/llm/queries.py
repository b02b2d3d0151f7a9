"""Queries that run each operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.chat_perspectives import render_speaker_perspectives
from formbook.llm.corpus import DOC_KEYS, collapse_spaces, select_keyed_texts
from formbook.llm.decontamination import find_contamination
from formbook.llm.exact_dedup import find_exact_duplicates
from formbook.llm.language_model import score_documents
from formbook.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from formbook.llm.piece_tokenizer import encode_documents, load_tokenizer
from formbook.llm.simhash_dedup import find_near_duplicates
from formbook.llm.source_mixing import plan_mix, cyclic_weights
from formbook.llm.substring_dedup import remove_repeated_spans
from formbook.llm.top_k_search import (
    build_block_index,
    quantise_embedding,
    search_top_k,
)
from formbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from formbook.operators.relational import alias_columns
from formbook.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
# Documents are hashed into this many folds, and one fold is held out when training each model.
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
NEAR_DUPLICATE_SETTINGS = {"shingle_words": 3, "max_distance": 3}
MIX_SETTINGS = {
    "weighting": cyclic_weights([5, 2, 1]),
    "budget_share": 1.5,
    "max_epochs": 2,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 2).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_is_held_out(TOXICITY_FOLDS)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, including the terms and labelled neighbours that explain the score."""
    scored_docs = score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted_label = (
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_docs.select(
        "doc_id",
        _is_held_out(TOXICITY_FOLDS),
        "score",
        predicted_label,
        "terms",
        "neighbours",
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and report per-document statistics."""
    cleaned_docs = remove_repeated_spans(
        read_corpus_table(spark, data_dir), min_words=50
    )
    digest = F.sha2(F.trim(collapse_spaces(F.col("text"))), 256).alias("kept_sha256")
    return cleaned_docs.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context-mixing model and an add-one smoothed unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    scored_docs = score_documents(docs, learn_from=~is_held_out)
    score_cols = alias_columns(
        train_tokens="train_tokens",
        base_score="unigram_score",
        score="log10_probability",
    )
    return scored_docs.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        *score_cols,
        "bits",
        "bits_per_byte"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalisation."""
    docs = read_corpus_table(spark, data_dir)
    digest = F.sha2(collapse_spaces(F.col("text")), 256).alias("text_sha256")
    digests = select_keyed_texts(docs).select(*DOC_KEYS, digest).distinct()
    return find_exact_duplicates(docs).join(digests, DOC_KEYS).drop("text_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir), **NEAR_DUPLICATE_SETTINGS
    )
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and report per-document statistics."""
    docs = read_corpus_table(spark, data_dir)
    cleaned_docs = apply_bitmaps(
        docs, compute_keep_bitmaps(docs, min_documents=10, keep_first=False)
    )
    return cleaned_docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with each source capped at two epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir), **MIX_SETTINGS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding(F.col("embedding"), 256).alias("vector")
    )
    return search_top_k(
        build_block_index(vectors),
        vectors.where("vec_id % 50 = 0"),
        5,
        exclude_self=True,
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and check that the encoding round-trips."""
    return encode_documents(
        read_corpus_table(spark, data_dir), load_tokenizer(spark, model_path)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-level 10-gram overlap with the benchmark, and the benchmark items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report_cols = alias_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        contaminated="n_hit > 0",
    )
    return find_contamination(docs, benchmark, ngram_words=10).select(
        "doc_id", "n_words", "n_hit", *report_cols
    )
