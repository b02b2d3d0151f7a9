"""Repair conversations at minimum cost into an optional system prompt followed by complete user/assistant pairs.

Only role initials and message faults are sent to Python, where an agenda-based search finds the minimum-cost repair.
Long conversations are split into segments. Each segment is solved for every possible entry and exit state, and
the same search then merges those candidates hierarchically, with a bounded number of segments per group.
The result matches solving the whole conversation at once, but no task has to hold all of it in memory.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import ASCII_WHITESPACE, text_or_empty
from formbook.llm.kernels.derivations import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    OPEN_STATES,
    TRUNCATED,
    EditCosts,
    Move,
    find_min_cost_moves,
    get_repaired_role_initials,
    find_segment_repairs,
)
from formbook.operators.relational import alias_columns
from formbook.operators.windows import (
    THROUGH,
    Framed,
    row_count,
    with_window_aggregates,
)
from formbook.workspace import materialize, materialize_with_metrics

SEGMENT_MESSAGES = 256
SENTENCE_TERMINATORS = (".", "!", "?")
# Most conversations share a few role and fault patterns, so each task caches up to this many results.
REPAIR_CACHE_SIZE = 4096
_SEGMENT_KEYS = ["conv_id", "segment"]
_MOVE_FIELDS = "entry: int, exit: int, cost: long, audit: string"
_FIRST_LETTER = ord("A")
_INVALID_ROLE_PAIR_PATTERN = "(?!su|ua|au).(?=.)"


def _flag_message_faults(messages: DataFrame) -> DataFrame:
    """Add each message's 1-based ``position``, its conversation's ``n_messages``, and its first matching fault."""
    columns = alias_columns(
        turn="bigint(turn)", role="string(role)", text=text_or_empty()
    )
    rows = messages.where("conv_id IS NOT NULL").select("conv_id", *columns)
    # The generated id only breaks ties between identical rows, so its nondeterminism does not affect the result.
    rows = rows.withColumns(
        {"digest": F.sha2("text", 256), "copy": F.monotonically_increasing_id()}
    )
    counts = {"position": row_count(THROUGH), "n_messages": row_count()}
    rows = with_window_aggregates(
        rows, ["conv_id"], ["turn", "role", "text", "copy"], **counts
    )
    rows = with_window_aggregates(
        rows, ["conv_id", "role", "digest"], first_seen=Framed(F.min, F.col("position"))
    )
    last_char = F.right(F.rtrim("text", F.lit(ASCII_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("first_seen") < F.col("position"), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    return rows.withColumn("fault", fault)


def _build_segments(
    flagged_messages: DataFrame, segment_size: int, costs: EditCosts
) -> DataFrame:
    """Group messages into segments of ``segment_size`` and compute each segment's candidate repair ``moves``."""

    @F.arrow_udf(f"array<struct<{_MOVE_FIELDS}, roles: string>>")
    def find_repairs_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        @lru_cache(REPAIR_CACHE_SIZE)
        def solve_segment(
            initials: str, faults: tuple, is_first: bool, is_last: bool
        ) -> list[dict]:
            moves = find_segment_repairs(initials, faults, is_first, is_last, costs)
            return [
                move._asdict() | {"roles": get_repaired_role_initials(initials, move)}
                for move in moves
            ]

        for columns in batches:
            initials, faults, *boundary_flags = (
                column.to_pylist() for column in columns
            )
            yield pa.array(
                list(map(solve_segment, initials, map(tuple, faults), *boundary_flags))
            )

    aggregations = alias_columns(
        given="sort_array(collect_list(struct(position, turn, role, text, fault)))",
        is_last="max(position) = max(n_messages)",
    )
    initials = "array_join(transform(given.role, role -> if(role RLIKE '^[sua]', left(role, 1), '?')), '')"
    return (
        flagged_messages.groupBy(
            "conv_id", *alias_columns(segment=f"(position - 1) DIV {segment_size}")
        )
        .agg(*aggregations)
        .withColumn("initials", F.expr(initials))
        .withColumn(
            "moves",
            find_repairs_udf(
                "initials", "given.fault", F.col("segment") == 0, "is_last"
            ),
        )
    )


def _compose_moves(groups: pa.Array) -> pa.Array:
    def compose_group(steps: list[list[dict]]) -> list[dict]:
        moves = find_min_cost_moves(
            [[Move(**move) for move in step] for step in steps], OPEN_STATES
        )
        return [move._asdict() for move in sorted(moves, key=lambda move: move.audit)]

    return pa.array(list(map(compose_group, groups.to_pylist())))


def _select_segment_moves(
    segments: DataFrame, max_segments: int, fan_in: int
) -> DataFrame:
    """Return the index (``choice``) of each segment's selected move, given up to ``max_segments`` per conversation.

    A segment's moves are sorted by audit, so the next level can encode each as one letter and preserve their order.
    """
    if max_segments == 1:
        return segments.select(*_SEGMENT_KEYS, F.lit(0).alias("choice"))
    audit_expr = f"char({_FIRST_LETTER} + at) AS audit"
    encoded_moves = f"transform(moves, (move, at) -> struct(move.entry, move.exit, move.cost, {audit_expr})) AS moves"
    groups = materialize(
        segments.selectExpr(*_SEGMENT_KEYS, encoded_moves)
        .groupBy("conv_id", *alias_columns(parent=f"segment DIV {fan_in}"))
        .agg(
            *alias_columns(
                steps="sort_array(collect_list(struct(segment, moves))).moves"
            )
        )
        .withColumn(
            "moves",
            F.arrow_udf(_compose_moves, f"array<struct<{_MOVE_FIELDS}>>")("steps"),
        )
        .selectExpr("conv_id", "parent AS segment", "moves")
    )
    return (
        groups.join(
            _select_segment_moves(groups, -(-max_segments // fan_in), fan_in),
            _SEGMENT_KEYS,
        )
        .selectExpr(
            *_SEGMENT_KEYS, "posexplode(split(moves[choice].audit, '')) AS (at, letter)"
        )
        .selectExpr(
            "conv_id",
            f"segment * {fan_in} + at AS segment",
            f"ascii(letter) - {_FIRST_LETTER} AS choice",
        )
    )


def _apply_edits(messages: Column, move: Column) -> Column:
    """Apply a move's edits to the segment's original messages."""

    def build_message(edit: Column, index: Column) -> Column:
        source = F.when(
            edit != INSERT,
            F.get(
                messages,
                F.length(F.replace(F.left(move["audit"], index), F.lit(INSERT))),
            ),
        )
        expected_role = F.when(
            F.substr(move["roles"], index + 1, F.lit(1)) == "u", "user"
        ).otherwise("assistant")
        role = F.when(edit == KEEP, source["role"]).otherwise(expected_role)
        text = F.coalesce(source["text"], F.lit(""))
        return F.struct(
            *alias_columns(turn=source["turn"], role=role, text=text, edit=edit)
        )

    return F.filter(
        F.transform(F.split(move["audit"], ""), build_message),
        lambda message: message["edit"] != DELETE,
    )


def _is_single_segment() -> Column:
    return (F.col("segment") == 0) & F.col("is_last")


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_messages: int = SEGMENT_MESSAGES,
) -> DataFrame:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and is ordered by the last three, nulls first.
    Each message is flagged with the first fault that applies: *blank* if its text is null or only ASCII whitespace,
    *duplicate* if the same role and text occurred earlier (including duplicate rows), and *truncated* if it does
    not end with a sentence terminator. An edit keeps a message, changes its role to user or assistant, deletes it,
    or inserts an empty one. Blank and duplicate messages must be deleted; those with a null or unknown role cannot
    be kept unchanged. Cost ties go to the repair whose audit (the string of edit initials) sorts first. Rows with a
    null ``conv_id`` are dropped, other columns are ignored, texts are never truncated, and empty input gives
    empty output.

    Returns:
        One row per segment of up to ``segment_messages`` input messages, so usually one per conversation:
        ``conv_id``, the 0-based ``segment`` and ``is_last``; the original ``turns``, role ``initials`` and
        ``faults``; the segment's ``cost`` and ``audit``; and the repaired ``messages``, each with its ``edit``.

    Raises:
        ValueError: If any cost is negative, the insert cost is zero, or ``segment_messages`` is less than 2.
    """
    if min(costs) < 0 or costs.insert == 0 or segment_messages < 2:
        raise ValueError(
            "costs cannot be negative, inserting must cost something, and segments need two messages"
        )
    segments = _build_segments(_flag_message_faults(messages), segment_messages, costs)
    segments, metrics = materialize_with_metrics(segments, last=F.max("segment"))
    selected = segments.where(_is_single_segment()).withColumn("choice", F.lit(0))
    if metrics["last"]:
        multi_segment = segments.where(~_is_single_segment())
        selected = selected.unionByName(
            multi_segment.join(
                _select_segment_moves(
                    multi_segment, metrics["last"] + 1, segment_messages
                ),
                _SEGMENT_KEYS,
            )
        )
    move = F.col("moves")[F.col("choice")]
    repair_cols = alias_columns(
        cost=move["cost"],
        audit=move["audit"],
        messages=_apply_edits(F.col("given"), move),
    )
    return selected.select(
        *_SEGMENT_KEYS,
        "is_last",
        *alias_columns(turns="given.turn", faults="given.fault"),
        "initials",
        *repair_cols,
    )


def _hash_sorted_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for batch in batches
        for segment in zip(batch["conv_id"], batch["transcript"])
    )
    for conv_id, conv_segments in groupby(segments, itemgetter(0)):
        digest, separator = hashlib.sha256(), b""
        for _, transcript in conv_segments:
            if text := transcript.as_py():
                digest.update(separator + text)
                separator = b"\n"
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "repaired_sha256": [digest.hexdigest()]}
        )


def _compute_transcript_digests(repaired: DataFrame) -> DataFrame:
    """Hash each transcript. Digests cannot be merged, so a long conversation's segments stream through one task."""
    transcript_expr = r"binary(array_join(transform(messages, each -> each.role || ':' || each.text), '\n'))"
    segments = repaired.withColumn("transcript", F.expr(transcript_expr))
    single_segment_digests = segments.where(_is_single_segment()).select(
        "conv_id", *alias_columns(repaired_sha256="sha2(transcript, 256)")
    )
    multi_segment = segments.where(~_is_single_segment()).select(
        *_SEGMENT_KEYS, "transcript"
    )
    sorted_segments = multi_segment.repartition("conv_id").sortWithinPartitions(
        *_SEGMENT_KEYS
    )
    return single_segment_digests.union(
        sorted_segments.mapInArrow(_hash_sorted_segments, single_segment_digests.schema)
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` into one row per conversation.

    Returns:
        ``conv_id``; ``gaps``, the count of missing turn numbers between the minimum and maximum (0 if all turns are
        null, and null if the count overflows a long); the ``blank``, ``duplicate`` and ``truncated`` message counts;
        ``illegal``, the count of invalid adjacent role pairs; ``cost`` and ``audit``; and ``repaired_sha256``, the
        digest of the repaired ``role:text`` lines.
    """
    turns = repaired.select(
        "conv_id", F.explode(F.col("turns").cast("array<decimal(20)>")).alias("turn")
    )
    gaps_expr = (
        "try_cast(zeroifnull(max(turn) - min(turn) + 1 - count(DISTINCT turn)) AS long)"
    )
    fault_counts = {
        fault: f"sum(size(filter(faults, fault -> fault = '{fault}')))"
        for fault in (BLANK, DUPLICATE, TRUNCATED)
    }
    aggregations = alias_columns(
        **fault_counts,
        cost="sum(cost)",
        parts="sort_array(collect_list(struct(segment, initials, audit)))",
    )
    summary_cols = alias_columns(
        illegal=f"bigint(regexp_count(array_join(parts.initials, ''), '{_INVALID_ROLE_PAIR_PATTERN}'))",
        cost="cost",
        audit="array_join(parts.audit, '')",
    )
    return (
        repaired.groupBy("conv_id")
        .agg(*aggregations)
        .join(turns.groupBy("conv_id").agg(*alias_columns(gaps=gaps_expr)), "conv_id")
        .join(_compute_transcript_digests(repaired), "conv_id")
        .select("conv_id", "gaps", *fault_counts, *summary_cols, "repaired_sha256")
    )
