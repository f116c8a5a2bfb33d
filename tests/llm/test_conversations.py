"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from tellerwatch.llm.auction import (
    END,
    FINAL_PRICES,
    START,
    Costs,
    find_cheapest_routes,
)
from tellerwatch.llm.conversations import (
    RepairSettings,
    repair_conversations,
    summarise,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, row_counts, digest
from tests.support import make_dataframe

EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "part", "size", "place", "rows"]
SCHEMA = ", ".join(
    [
        "conv_id bigint, turn bigint, role string, text string",
        *(f"`{name}` string" for name in EXTRA_COLUMNS),
    ]
)
VALID = re.compile("(s?(ua)+)?")
VALID_SO_FAR = re.compile("s?(ua)*u?")


def search(rows):
    """Return the minimum (cost, audit, turns) for (role, text, defect) rows by uniform-cost search of edit scripts."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_codes, turns = heapq.heappop(queue)
        if (
            not VALID_SO_FAR.fullmatch(role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and VALID.fullmatch(role_codes):
            return cost, audit, turns
        edits = [(3, "I", 0, (role, "")) for role in ("user", "assistant")]
        for role, text, defect in rows[position : position + 1]:
            edits.append((4, "D", 1))
            if defect not in ("blank", "duplicate"):
                penalty = 3 * (defect == "truncated")
                edits.append((penalty, "K", 1, (role, text)))
                edits += [
                    (3 + penalty, "R", 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, consumed, *new_turns in edits:
            new_codes = "".join(role[:1] or "?" for role, _ in new_turns)
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    position + consumed,
                    role_codes + new_codes,
                    (*turns, *new_turns),
                ),
            )


def report(rows):
    """Return the expected `summarise` output for one conversation."""
    sorted_rows = sorted(
        (row["turn"] is not None, row["turn"], row["role"] or "", row["text"] or "")
        for row in rows
    )
    classified = []
    for *_, role, text in sorted_rows:
        defects = {
            "blank": not re.search(r"[^\x20\x09-\x0D]", text),
            "duplicate": any((role, text) == earlier[:2] for earlier in classified),
            "truncated": not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text),
        }
        classified.append((role, text, next(filter(defects.get, defects), None)))
    turn_numbers = {row["turn"] for row in rows} - {None}
    counts = Counter(defect for *_, defect in classified)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        left[0][:1] + right[0][:1] not in ("su", "ua", "au")
        for left, right in pairwise(classified)
    )
    cost, audit, turns = search(classified)
    transcript = "\n".join(f"{role}:{text}" for role, text in turns)
    return (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        illegal,
        cost,
        audit,
        digest(transcript),
    )


def turn(conv_id, turn_number, role, text):
    return {
        "conv_id": conv_id,
        "turn": turn_number,
        "role": role,
        "text": text,
        **dict.fromkeys(EXTRA_COLUMNS, "x"),
    }


def skewed_conversation_rows():
    """Generate short conversations, one with a null id, and a long one containing about a third of all rows."""
    rng = random.Random(5)
    roles = [*["user", "assistant"] * 4, "system", "admin", "tool", "", None, "üser"]

    def generate_turn(conv_id, turn_limit):
        texts = [
            f"Line {rng.randrange(3 * turn_limit)}{suffix}"
            for suffix in (".", "? \n", "!", ".", " é")
        ]
        turn_number = rng.randrange(-2, turn_limit) if rng.random() < 0.95 else None
        return turn(
            conv_id,
            turn_number,
            rng.choice(roles),
            rng.choice([*texts * 3, "", " \t\v", None, "\xa0"]),
        )

    rows = [
        generate_turn(conv_id, 8)
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 9))
    ]
    rows += [generate_turn(-1, 300) for _ in range(400)]
    return [
        *rows,
        *rows[:20],
        turn(900, 0, "user", "long " * 300_000),
        turn(900, 2**62, "assistant", "Yes."),
    ]


def test_finds_lexicographically_first_min_cost_edit_script():
    defects = {"x": "blank", **dict.fromkeys("SUAO", "truncated")}
    rng = random.Random(1)
    short_sequences = (
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUAOx", repeat=length)
    )
    for symbols in [
        *short_sequences,
        *("".join(rng.choices("uuuaaasoUAx", k=23)) for _ in range(100)),
    ]:
        route = find_cheapest_routes(symbols + END, FINAL_PRICES, Costs())[START]
        assert (
            route[:2]
            == search(
                [(symbol.lower(), "", defects.get(symbol)) for symbol in symbols]
            )[:2]
        ), symbols


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "Time?"),
    ]
    rows = [
        turn(7, 2 * index, role, text) for index, (role, text) in enumerate(messages)
    ]
    repaired = repair_conversations(make_dataframe(spark, SCHEMA, rows[::-1])).first()
    # KKDRKI has the same cost, but ties are broken lexicographically and I sorts before R.
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KKDIKR",
        10,
        4,
        3,
    )
    assert repaired.turns == [
        *messages[:2],
        ("assistant", ""),
        messages[3],
        ("assistant", "Time?"),
    ]


@pytest.mark.parametrize(
    "part_bytes", [RepairSettings.part_bytes, 1_500], ids=["whole", "in parts"]
)
def test_summary_matches_reference_regardless_of_part_size(
    spark, as_if_large, part_bytes
):
    rows = skewed_conversation_rows()
    by_conversation = defaultdict(list)
    for row in rows:
        by_conversation[row["conv_id"]].append(row)
    repaired_df = repair_conversations(
        make_dataframe(spark, SCHEMA, rows), RepairSettings(part_bytes=part_bytes)
    )
    assert row_counts(summarise(repaired_df)) == Counter(
        (conv_id, *report(turns)) for conv_id, turns in by_conversation.items()
    )
    assert (repaired_df.where("conv_id = -1").count() > 50) == (part_bytes == 1_500)


def test_empty_input_returns_no_rows(spark):
    assert (
        summarise(repair_conversations(make_dataframe(spark, SCHEMA, []))).collect()
        == []
    )
