"""Tests for conversation repair. All chat turns are synthetic, and most are intentionally malformed."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from formbook.llm.conversation_repair import repair_conversations, build_repair_report
from formbook.llm.kernels.derivations import EditCosts, find_segment_repairs
from tests.llm.support import collect_all

Message = tuple[int | None, int | None, str | None, str | None]
SCHEMA = "conv_id long, turn long, role string, text string"
CLASHING_COLUMNS = [
    "position",
    "segment",
    "fault",
    "digest",
    "copy",
    "moves",
    "cost",
    "audit",
    "count",
]
WELL_FORMED = re.compile("(s?(ua)+)?")
# Allowed transitions between role initials; the empty string is the start state.
VALID_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def candidate_edits(
    role: str | None, text: str, fault: str | None
) -> Iterator[tuple[int, str, list]]:
    yield 3, "D", []
    if fault in (None, "truncated"):
        yield bool(fault), "K", [(role or "?", text)]
        yield from (
            (2 + bool(fault), "R", [(new_role, text)])
            for new_role in ("user", "assistant")
        )


def find_min_cost_repair(messages: list[tuple]) -> tuple[int, str, list]:
    """Find the minimum-cost repair by backward dynamic programming, keeping the best suffix per preceding role."""
    best = {}
    for message in [None, *reversed(messages)]:
        candidates = {
            prev_role: (
                [(0, "", [])] if message is None and prev_role in ("", "a") else []
            )
            for prev_role in VALID_NEXT_ROLES
        }
        for prev_role, (cost, op_code, emitted) in product(
            VALID_NEXT_ROLES, list(candidate_edits(*message)) if message else []
        ):
            if not emitted or emitted[0][0][0] in VALID_NEXT_ROLES[prev_role]:
                suffix = best[emitted[0][0][0] if emitted else prev_role]
                candidates[prev_role].append(
                    (cost + suffix[0], op_code + suffix[1], emitted + suffix[2])
                )
        for _, prev_role in product(range(2), VALID_NEXT_ROLES):
            role = "assistant" if prev_role == "u" else "user"
            candidates[prev_role] += [
                (2 + cost, "I" + audit, [(role, ""), *emitted])
                for cost, audit, emitted in candidates[role[0]]
            ]
        best = {prev_role: min(repairs) for prev_role, repairs in candidates.items()}
    return best[""]


def brute_force_report(rows: Iterable[Message]) -> Iterator[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role, text or ""))
    conversations.pop(None, None)
    for conv_id, conv_rows in conversations.items():
        conv_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        seen, messages = set(), []
        for _, role, text in conv_rows:
            last_byte = text.encode().strip()[-1:]
            faults = {
                "blank": not last_byte,
                "duplicate": (role, text) in seen,
                "truncated": last_byte not in b".!?",
            }
            messages.append((role, text, next(filter(faults.get, faults), None)))
            seen.add((role, text))
        turns = {turn for turn, _, _ in conv_rows} - {None}
        transitions = [
            "".join(pair)
            for pair in pairwise((role or "?")[0] for role, _, _ in messages)
        ]
        cost, audit, repaired = find_min_cost_repair(messages)
        yield (
            conv_id,
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *([fault for _, _, fault in messages].count(name) for name in faults),
            sum(pair not in ("su", "ua", "au") for pair in transitions),
            cost,
            audit,
            sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )


def generate_malformed_conversation(conv_id: int, size: int) -> list[Message]:
    rng = Random(conv_id)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n",
        "Again.",
        "Cut of",
        "Why? \r\n",
        "Quoted.\N{NO-BREAK SPACE}",
    ]
    return [
        (
            conv_id,
            rng.choice([None, *[i + rng.randint(0, 2)] * 9]),
            rng.choice(roles),
            text,
        )
        for i in range(size)
        for text in [rng.choice(texts + [f"Line {i}!"] * 10)]
        * rng.choice([1] * 9 + [2])
    ]


MESSAGES = [
    *(
        message
        for conv_id in range(300)
        for message in generate_malformed_conversation(conv_id, 1 + conv_id % 9)
    ),
    *generate_malformed_conversation(300, 1200),
    *[(301, 0, "user", "Hello?")] * 400,
    *(
        (302, turn, ("user", "assistant")[turn % 2], f"{'long ' * 50_000}{turn}.")
        for turn in range(4)
    ),
    (303, None, "system", None),
    (304, 0, "system", "Be brief."),
    (304, 1, "assistant", "Hello."),
    (304, 4, "user", "Tell me a"),
    (304, 5, "user", "Once upon a time."),
    (304, 6, "user", ""),
    (None, 0, "user", "Lost."),
]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("clash"))
    )


@pytest.fixture(scope="module")
def results(spark):
    gap_overflow_rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    return collect_all(
        spark,
        usual=lambda: build_repair_report(repair_conversations(table(spark, MESSAGES))),
        levels=lambda: build_repair_report(
            repair_conversations(table(spark, MESSAGES[::-1]), segment_messages=5)
        ),
        repaired=lambda: repair_conversations(table(spark, MESSAGES)),
        cheap_deletes=lambda: repair_conversations(
            table(spark, MESSAGES[-6:]), EditCosts(delete=0, truncated=9)
        ),
        far_apart=lambda: build_repair_report(
            repair_conversations(table(spark, gap_overflow_rows))
        ),
        empty=lambda: build_repair_report(repair_conversations(table(spark, []))),
    )


@pytest.mark.parametrize("name", ["usual", "levels"])
def test_report_matches_brute_force_regardless_of_segment_size(results, name):
    assert sorted(results[name]) == sorted(brute_force_report(MESSAGES))


def test_oversized_conversation_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("formbook.operators.windows.WINDOW_ROWS", 100)
    repaired_df = repair_conversations(table(spark, MESSAGES), segment_messages=64)
    assert repaired_df.agg(F.max(F.size("turns"))).first()[0] == 64
    assert sorted(build_repair_report(repaired_df).collect()) == sorted(
        brute_force_report(MESSAGES)
    )


def test_segment_repair_finds_min_cost_edit_script():
    inserted_roles = ["", "u", "a", "ua", "au"]
    insertions = [
        (2 * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for roles in inserted_roles
    ]
    variants = list(product("sua?", [""], [None, "truncated", "blank"]))
    for messages in [
        *product(variants, repeat=1),
        *product(variants, repeat=2),
        *list(product(variants, repeat=3))[::173],
    ]:
        choices = [
            options
            for message in messages
            for options in (insertions, list(candidate_edits(*message)))
        ]
        expected = min(
            (sum(edit[0] for edit in script), "".join(edit[1] for edit in script))
            for script in product(*choices, insertions)
            if WELL_FORMED.fullmatch(
                "".join(role[0] for edit in script for role, _ in edit[2])
            )
        )
        initials, _, faults = zip(*messages)
        (actual,) = find_segment_repairs(
            "".join(initials), faults, True, True, EditCosts()
        )
        assert (
            (actual.cost, actual.audit)
            == expected
            == find_min_cost_repair(messages)[:2]
        )


def test_repaired_messages_record_their_edit_operation(results):
    (row,) = (row for row in results["repaired"] if row.conv_id == 304)
    assert (row.cost, row.audit, row.faults) == (
        8,
        "KIKKRD",
        [None, None, "truncated", None, "blank"],
    )
    assert row.messages == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hello.", "K"),
        (4, "user", "Tell me a", "K"),
        (5, "assistant", "Once upon a time.", "R"),
    ]


def test_edit_costs_are_configurable(spark, results):
    assert [
        (row.cost, row.audit, row.messages) for row in results["cheap_deletes"]
    ] == [(0, "DDDDD", [])]
    with pytest.raises(ValueError):
        repair_conversations(table(spark, []), EditCosts(insert=0))


def test_gap_count_overflow_returns_null_and_empty_input_returns_no_rows(results):
    assert [(row.gaps, row.audit) for row in results["far_apart"]] == [(None, "KK")]
    assert results["empty"] == []
