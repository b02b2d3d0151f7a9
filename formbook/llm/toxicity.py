"""Toxicity scoring by k-nearest labelled neighbours under TF-IDF cosine similarity.

Each term has its own dimension, and the neighbour search is exact. With plain TF-IDF the nearest neighbours are
texts on the same topic, because abusive words are only a small fraction of a text. Term weights are therefore boosted
by the significance of their association with the toxic label. The training examples are a sample capped in rows and
bytes, so their index can be broadcast and the corpus scored without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.corpus import repartition_if_small, text_or_empty
from formbook.llm.kernels.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_parent_indices,
    iter_text_slices,
)
from formbook.llm.kernels.inverted_index import BLOCK_SIZE, Block, SparseRows
from formbook.llm.kernels.memory import release_freed_memory
from formbook.llm.kernels.neighbour_votes import (
    apply_calibration,
    count_terms,
    sublinear_tf,
    fit_calibration,
    lookup_term_ids,
    build_unit_vectors,
    build_vector_index,
    distance_weighted_vote,
)
from formbook.llm.packed import Packed, serialize, unpack
from formbook.operators.relational import alias_columns, first_per_key, union_all
from formbook.workspace import materialize, materialize_with_metrics

NUM_FOLDS = 5
# Weight of a term that carries no information about the label.
BASE_TERM_WEIGHT = 0.01
# A term is boosted only if it is at least this many times as frequent in toxic examples as in clean ones.
MIN_LIFT = 5.0
# The boost reaches its maximum of 1 at this G statistic, which exceeds what chance produces across a million terms.
FULL_SIGNIFICANCE = 30.0
# Below that, the boost decays with this exponent so that many spuriously correlated terms cannot outweigh abusive ones.
UNCERTAINTY_EXPONENT = 3
_STRATA = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]
PREDICTION_TYPE = "struct<score: double, terms: array<string>, neighbours: array<struct<doc_id: long, cosine: double, toxic: int>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and their calibration parameters.

    Attributes:
        vocabulary: The terms that occur in the examples.
        idf: The inverse document frequency of each term, followed by one entry for out-of-vocabulary terms.
        emphasis: The supervised term weights that multiply each entry of ``idf``.
        examples: The example ids and labels in index order, and the serialized index blocks of term counts.
        neighbours: The number of nearest neighbours that vote.
        curve: The intercept and slope of the logistic curve that maps votes to probabilities.
    """

    vocabulary: Packed
    idf: Packed
    emphasis: Packed
    examples: Packed
    neighbours: int
    curve: tuple[float, float] = (-np.inf, 0.0)


def _drain_blocks(blocks: list[bytes]) -> Iterator[Block]:
    """Deserialize the blocks one at a time, removing each from the list."""
    while blocks:
        yield Block(*unpack(blocks.pop(0)))


class _ToxicityScorer:
    """A model deserialized for use within one task. Examples masked by ``absent`` are excluded from voting."""

    def __init__(self, model: ToxicityModel, absent: np.ndarray | bool = False):
        self.model = model
        self.vocabulary = model.vocabulary.unpack()
        self.emphasis = model.emphasis.unpack()
        self.doc_ids, self.labels, blocks = model.examples.unpack()
        self.term_weights, include_mask = model.idf.unpack() * self.emphasis, ~np.full(
            len(self.labels), absent
        )
        release_freed_memory()
        self.index = build_vector_index(
            _drain_blocks(blocks), self.term_weights, include_mask
        )
        release_freed_memory()

    def _nearest(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        vectors = build_unit_vectors(texts, self.vocabulary, self.term_weights)
        return vectors, *self.index.search(vectors, self.model.neighbours)

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated vote for each text. Texts must be non-null."""
        _, neighbour_idx, cosines = self._nearest(texts)
        return distance_weighted_vote(cosines, neighbour_idx, self.labels)

    def _surest_terms(self, vectors: SparseRows) -> pa.ListArray:
        vectors = vectors.where((self.emphasis > BASE_TERM_WEIGHT).take(vectors.terms))
        rows = lengths_to_parent_indices(vectors.lengths)
        boost = self.emphasis[vectors.terms] - BASE_TERM_WEIGHT
        max_boost = np.zeros(len(vectors.lengths))
        np.maximum.at(max_boost, rows, boost)
        top_idx = np.flatnonzero(
            boost > np.maximum(max_boost[rows] / 2, BASE_TERM_WEIGHT)
        )
        top_idx = top_idx[np.lexsort((vectors.terms[top_idx], rows[top_idx]))]
        return to_list_array(
            self.vocabulary.take(vectors.terms[top_idx]),
            np.bincount(rows[top_idx], minlength=len(max_boost)),
        )

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``PREDICTION_TYPE`` struct for each text. Texts must be non-null."""
        vectors, neighbour_idx, cosines = self._nearest(texts)
        is_match = cosines > 0
        neighbour_fields = [
            self.doc_ids[neighbour_idx[is_match]],
            cosines[is_match].clip(max=1),
            self.labels[neighbour_idx[is_match]],
        ]
        neighbours = to_list_array(
            pa.StructArray.from_arrays(neighbour_fields, ["doc_id", "cosine", "toxic"]),
            is_match.sum(axis=1),
        )
        fields = [
            apply_calibration(
                distance_weighted_vote(cosines, neighbour_idx, self.labels),
                self.model.curve,
            ),
            self._surest_terms(vectors),
        ]
        return pa.StructArray.from_arrays(
            [*fields, neighbours], ["score", "terms", "neighbours"]
        )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf(PREDICTION_TYPE)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_scorer = cache(partial(_ToxicityScorer, model))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    get_scorer().verdicts(texts[chunk])
                    for chunk in iter_text_slices(texts)
                ]
            )
        get_scorer.cache_clear()
        release_freed_memory()

    return predict(_valid_utf8_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the supporting evidence for every row.

    The evidence is the text's most indicative ``terms`` and its ``neighbours``, nearest first. The score depends
    only on the full text, so duplicate rows and rows with a null id are scored like any other.
    A text that shares no term with any example, such as a null or empty one, has no neighbours and gets the score
    of a unanimous clean vote. Ties between neighbours favour toxic examples and are then broken deterministically.
    Other columns are ignored, and empty input produces empty output.
    """
    predictions = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _predict_toxicity(model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    return docs.where(_predict_toxicity(model)["score"] < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a deduplicated sample, capped per label at ``max_rows`` and ``max_bytes``, and the full label counts."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    matched_labels, totals = materialize_with_metrics(
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi"),
        clean=F.expr("count_if(label = 0)"),
        toxic=F.expr("count_if(label = 1)"),
    )
    totals = np.array([totals["clean"], totals["toxic"]])

    # Pre-filter on the hash so that only a small multiple of the sample size has to be sorted.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    candidates = matched_labels.where(
        sample_key * F.lit(totals.tolist())[F.col("label")] < 2 * max_rows + 100
    )
    sample = union_all(
        candidates.where(f"label = {label}")
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", _valid_utf8_text()).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = first_per_key(
        texts.withColumn("digest", F.xxhash64("text")), ["digest", "label"], ["doc_id"]
    )
    derived_cols = alias_columns(
        doc_id="bigint(doc_id)",
        fold=f"pmod(digest, {NUM_FOLDS})",
        size="octet_length(text)",
    )
    deduplicated = materialize(
        deduplicated.select("text", "label", "digest", *derived_cols)
    )

    running_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(sample_key, "digest")
    )
    size_flags = deduplicated.where(F.col("size") <= max_bytes).select(
        "label", "digest", (running_bytes <= max_bytes).alias("fits")
    )
    return (
        deduplicated.join(
            materialize(size_flags.where("fits")), ["label", "digest"], "left_semi"
        ),
        totals,
    )


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each term's sublinear frequencies, with one output column per label and fold."""
    for batch in _split_batches(batches):
        terms, counts = count_terms(batch["text"])
        strata = np.repeat(
            batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy(),
            counts.lengths,
        )
        tf_sums = np.bincount(
            strata * len(terms) + counts.terms,
            sublinear_tf(counts.weights),
            2 * NUM_FOLDS * len(terms),
        )
        yield pa.record_batch(
            [terms, *tf_sums.reshape(2 * NUM_FOLDS, len(terms)).astype(float)],
            ["term", *_STRATA],
        )


def _term_weight(stratum_sizes: np.ndarray, folds: list[int]) -> Column:
    """Compute a term's weight from its frequencies in ``folds`` and the example counts ``stratum_sizes[label, fold]``."""
    n_clean, n_toxic = stratum_sizes[:, folds].sum(axis=1).clip(min=1).tolist()
    clean, toxic = (
        sum(F.col(f"{label}_{fold}") for fold in folds) for label in ("clean", "toxic")
    )
    rate = (clean + toxic) / (n_clean + n_toxic)
    g_statistic = 2 * (
        toxic * F.ln(toxic / rate / n_toxic)
        + F.zeroifnull(clean * F.ln(clean / rate / n_clean))
    )
    boost = F.least(g_statistic / FULL_SIGNIFICANCE, F.lit(1)) ** UNCERTAINTY_EXPONENT
    return BASE_TERM_WEIGHT + F.when(
        (toxic > 0) & (toxic * n_clean >= MIN_LIFT * clean * n_toxic), boost
    ).otherwise(0)


def _compute_term_weights(
    examples: DataFrame, stratum_sizes: np.ndarray
) -> list[Packed]:
    """Return the vocabulary, then the term weights with each fold held out, then the term weights from all folds."""
    partial_freqs = examples.mapInArrow(
        _count_term_frequencies,
        ", ".join(["term string", *(f"{name} double" for name in _STRATA)]),
    )
    term_freqs = partial_freqs.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _STRATA)
    )
    fold_weights = F.array(
        *(
            _term_weight(
                stratum_sizes, [fold for fold in range(NUM_FOLDS) if fold != held_out]
            )
            for held_out in range(NUM_FOLDS + 1)
        )
    )
    boosted = F.when(
        F.array_max("emphases") > BASE_TERM_WEIGHT, F.col("emphases")
    ).alias("raised")
    table = (
        term_freqs.withColumn("emphases", fold_weights)
        .select("term", boosted)
        .toArrow()
    )
    spark = examples.sparkSession
    table = table.sort_by("term")
    packed = [Packed(spark, table["term"].combine_chunks())]
    weights = np.full(len(table) + 1, BASE_TERM_WEIGHT)
    for values in (
        np.asarray(pc.list_flatten(table["raised"])).reshape(-1, NUM_FOLDS + 1).T
    ):
        weights[np.flatnonzero(table["raised"].is_valid())] = values
        packed.append(Packed(spark, weights))
    return packed


def _count_document_frequencies(
    packed: Packed, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each term. The total document count is emitted under id ``len(vocabulary)``."""
    vocabulary = packed.unpack()
    doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
    n_texts = 0
    for batch in _split_batches(batches):
        terms, counts = count_terms(batch["text"])
        doc_freqs[lookup_term_ids(terms, vocabulary)] += np.bincount(counts.terms)
        n_texts += len(batch)
    doc_freqs[-1] = n_texts
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _compute_idf(docs: DataFrame, vocabulary: Packed) -> Packed:
    """Return the smoothed IDF of each term over the whole corpus, followed by the IDF of an unseen term."""
    texts = repartition_if_small(docs.select(_valid_utf8_text()))
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, vocabulary), "term long, holders long"
    )
    counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        counts["term"], counts["holders"], len(vocabulary.unpack()) + 1
    )
    return Packed(
        docs.sparkSession,
        1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 0))),
    )


def _vectorise_examples(
    packed: Packed, idf: Packed, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each example's term counts and a clustering key, ``kind``: the common term that it uses most."""
    vocabulary = packed.unpack()
    prevalence = np.exp(-idf.unpack())
    for batch in _split_batches(batches):
        terms, (lengths, local_ids, counts) = count_terms(batch["text"])
        term_ids = lookup_term_ids(terms, vocabulary)[local_ids]
        scores = counts * prevalence[term_ids]
        rows = lengths_to_parent_indices(lengths)
        max_scores = np.zeros(len(batch))
        cluster_keys = np.full(len(batch), -1)
        np.maximum.at(max_scores, rows, scores)
        np.maximum.at(
            cluster_keys, rows, np.where(scores == max_scores[rows], term_ids, -1)
        )
        yield (
            batch.select(["doc_id", "digest", "label", "fold"])
            .append_column("kind", pa.array(cluster_keys))
            .append_column("terms", to_list_array(term_ids.astype(np.int32), lengths))
            .append_column("counts", to_list_array(counts.astype(np.int32), lengths))
        )


def _index_examples(
    examples: DataFrame, vocabulary: Packed, idf: Packed
) -> tuple[Packed, np.ndarray]:
    """Return the examples as index blocks, and their folds. Similar examples share a block to tighten its bounds."""
    schema = "doc_id long, digest long, label int, fold long, kind long, terms array<int>, counts array<int>"
    table = examples.mapInArrow(
        partial(_vectorise_examples, vocabulary, idf), schema
    ).toArrow()
    order = np.lexsort(
        [table["digest"], table["doc_id"], table["kind"], pc.negate(table["label"])]
    )
    blocks = []
    for start in range(0, len(table), BLOCK_SIZE):
        row_idx = order[start : start + BLOCK_SIZE]
        # Filter first, because calling take() directly on a chunked table would copy the whole table.
        block_rows = table.filter(np.isin(np.arange(len(table)), row_idx)).take(
            row_idx.argsort().argsort()
        )
        (term_ids, lengths), (counts, _) = flatten_lists(
            block_rows["terms"]
        ), flatten_lists(block_rows["counts"])
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        blocks.append(
            serialize(tuple(Block.of(SparseRows(lengths, term_ids, downcast_counts))))
        )
    doc_ids, labels, folds = (
        np.array(table[name])[order] for name in ("doc_id", "label", "fold")
    )
    del table
    release_freed_memory()
    return Packed(examples.sparkSession, (doc_ids, labels, blocks)), folds.astype(
        np.uint8
    )


def _predict_out_of_fold(
    model: ToxicityModel,
    folds: np.ndarray,
    emphases: list[Packed],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each example's ``label`` and its ``vote``, using neighbours and term weights from the other folds only."""
    fold_batches = (
        (fold, batch.filter(batch["fold"].to_numpy() == fold))
        for batch in _split_batches(batches)
        for fold in batch["fold"].unique().to_pylist()
    )
    for fold, held_out in groupby(fold_batches, itemgetter(0)):
        scorer = _ToxicityScorer(
            replace(model, emphasis=emphases[fold]), absent=folds == fold
        )
        for _, batch in held_out:
            yield pa.record_batch(
                {"label": batch["label"], "vote": scorer.votes(batch["text"])}
            )
        del scorer
        release_freed_memory()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    examples_per_label: int = 20_000,
    bytes_per_label: int = 64 << 20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null or invalid labels and labels with no matching document are ignored. Conflicting labels for an id resolve
    to toxic. Labelled texts are deduplicated. If there are no toxic examples, every score is zero.
    Calibration uses out-of-fold votes, so an example affects neither its own term weights nor its neighbours.

    Args:
        docs: The corpus. Every row counts towards the document frequencies of the vocabulary terms.
            Out-of-vocabulary terms affect only a vector's norm, and use the IDF of an unseen term.
        labels: The training labels.
        neighbours: The number of nearest neighbours that vote.
        examples_per_label: Maximum sample size per label. Calibration restores the true class proportions.
        bytes_per_label: Maximum total size of the untruncated texts in that sample, which bounds the data collected
            and broadcast. For prose, each task's index is about 1.5 times the size of the text.
    """
    examples, label_counts = _sample_examples(
        docs, labels, examples_per_label, bytes_per_label
    )
    stratum_sizes = np.zeros((2, NUM_FOLDS), np.int64)
    for label, fold, count in examples.groupBy("label", "fold").count().collect():
        stratum_sizes[label, fold] = count
    examples = repartition_if_small(examples)
    vocabulary, *fold_weights, term_weights = _compute_term_weights(
        examples, stratum_sizes
    )
    idf = _compute_idf(docs, vocabulary)
    release_freed_memory()
    index, folds = _index_examples(examples, vocabulary, idf)
    release_freed_memory()
    model = ToxicityModel(vocabulary, idf, term_weights, index, neighbours)
    if not stratum_sizes[1].any():
        return model

    by_fold = examples.repartitionByRange(
        docs.sparkSession.sparkContext.defaultParallelism, "fold", "digest"
    )
    predict_oof = partial(_predict_out_of_fold, model, folds, fold_weights)
    oof_votes = (
        by_fold.sortWithinPartitions("fold")
        .mapInArrow(predict_oof, "label int, vote double")
        .toArrow()
    )
    oof_votes = oof_votes.sort_by([("label", "ascending"), ("vote", "ascending")])
    oof_labels = oof_votes["label"].to_numpy()
    sample_weights = (label_counts / stratum_sizes.sum(axis=1).clip(min=1))[oof_labels]
    return replace(
        model,
        curve=tuple(
            fit_calibration(oof_votes["vote"].to_numpy(), oof_labels, sample_weights)
        ),
    )
