"""Repair conversations so that an optional system turn is followed by pairs of user and assistant turns.

A conversation consists of the rows sharing a `conv_id`, each with a `turn` number, a `role` and a `text`. A row's fault
is the first that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier row) or
*truncated* (does not end in . ! or ?). Blank and duplicate rows are always dropped; `auction` chooses the remaining
edits to minimize cost.

Most conversations are shuffled once and repaired in a single task. Oversized conversations are split into parts. Each
part independently computes a 4x4 matrix of minimum state-to-state costs, and only these matrices are combined to derive
the remaining cost at the end of each part. Both paths produce the same result.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import add, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm import auction
from tellerwatch.llm.auction import (
    END,
    FINAL_PRICES,
    START,
    STATES,
    Costs,
    find_cheapest_routes,
)
from tellerwatch.llm.joins import join_lookup, join_sparse, stage
from tellerwatch.llm.tasks import map_partitions, map_rows
from tellerwatch.operators.ordered import ordered_groups

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_ROW_OVERHEAD_BYTES = 256
_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
_ROLE_INITIALS = {b"s": "s", b"u": "u", b"a": "a"}
_PREVIOUS_ROLE_BY_STATE = {
    auction.AFTER_USER: b"user",
    auction.AFTER_ASSISTANT: b"assistant",
}
_MAX_COUNT = 2**63 - 1

_KEY_FIELD = "key struct<conv_id: bigint>"
_PART_KEYS = ["key", "part"]
_SORT_COLUMNS = ["turn", "role", "text"]
_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
_REPAIRED_SCHEMA = f"{_KEY_FIELD}, part long, {_COUNT_FIELDS}, audit string, turns array<struct<role: binary, text: binary>>"


@dataclass(frozen=True)
class RepairSettings:
    """Edit costs and the approximate part size, `part_bytes`, which includes 256 bytes of overhead per row."""

    costs: Costs = Costs()
    part_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.costs) < 0 or self.costs.insert < 1 or self.part_bytes < 1:
            raise ValueError(
                "no cost may be negative, and insertions and parts may not be free or empty"
            )


class _Row(NamedTuple):
    turn: int | None
    role: bytes
    text: bytes
    is_repeat: bool

    @property
    def initial(self) -> str:
        return _ROLE_INITIALS.get(self.role[:1], "o")

    @property
    def fault(self) -> str | None:
        if not (content := self.text.rstrip()):
            return "blank"
        if self.is_repeat:
            return "duplicate"
        return None if content.endswith((b".", b"!", b"?")) else "truncated"

    @property
    def symbol(self) -> str:
        return {None: self.initial, "truncated": self.initial.upper()}.get(
            self.fault, auction.UNWANTED
        )


def repair_conversations(
    turns_df: DataFrame, settings: RepairSettings = RepairSettings()
) -> DataFrame:
    """Return each conversation's repaired `turns` (role, text), fault counts and `audit` of minimum-cost edits.

    The audit encodes each edit by its initial (Keep, Rerole, Delete, Insert); cost ties are broken lexicographically.
    Inserted turns have empty text. `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions
    between adjacent rows. Roles are identified by their first letter.

    A conversation marked `is_whole` produces one row. Larger ones produce one row per `part`, whose turns and audits
    can be concatenated and whose counts can be summed; see `summarise`. Rows are ordered by turn (nulls first), role
    and text. Null roles and texts are treated as empty, null ids form one conversation, repeated rows count as
    duplicates, and text length is unbounded. Other columns are ignored, and empty input produces no rows.
    """
    keyed_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.col("turn").cast("long"),
        *(
            F.coalesce(name, F.lit("")).cast("binary").alias(name)
            for name in ("role", "text")
        ),
    )
    oversized_df = stage(
        keyed_df.groupBy("key")
        .agg(F.sum(_size()).alias("size"))
        .where(F.col("size") > settings.part_bytes)
    )
    if oversized_df.isEmpty():
        return _repair_whole(keyed_df, settings.costs)
    sized_df = join_lookup(keyed_df, oversized_df, ["key"], "left")
    is_oversized = F.col("size").isNotNull()
    repaired_whole_df = _repair_whole(
        sized_df.where(~is_oversized).drop("size"), settings.costs
    )
    return repaired_whole_df.unionByName(
        _repair_in_parts(sized_df.where(is_oversized).drop("size"), settings)
    )


def summarise(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, `audit` and the SHA-256 of its repaired `role:text` lines.

    SHA-256 must be computed sequentially, so a conversation's parts are streamed through a single task in order.
    """

    def merge_parts(partition: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(partition, itemgetter(0)):
            totals, audits, digest, separator = (
                [0] * len(COUNT_COLUMNS),
                [],
                hashlib.sha256(),
                b"",
            )
            for _, *counts, audit, lines in group:
                totals = [min(total, _MAX_COUNT) for total in map(add, totals, counts)]
                audits.append(audit)
                if lines:
                    digest.update(separator + lines)
                    separator = b"\n"
            yield conv_id, *totals, "".join(audits), digest.hexdigest()

    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    summary_columns = ["conv_id", *COUNT_COLUMNS, "audit"]
    parts_df = (
        repaired_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"conv_id long, {_COUNT_FIELDS}, audit string, repaired_sha256 string"
    merged_df = map_partitions(
        parts_df.select(*summary_columns, lines.cast("binary").alias("lines")),
        merge_parts,
        schema,
    )
    return merged_df.union(
        repaired_df.where("is_whole").select(*summary_columns, F.sha2(lines, 256))
    )


def _size() -> Column:
    return F.length("text").cast("long") + F.length("role") + _ROW_OVERHEAD_BYTES


def _repair_whole(keyed_df: DataFrame, costs: Costs) -> DataFrame:
    def repair_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, itemgetter(0)):
            rows, seen = [], set()
            for _, turn, role, text in group:
                rows.append(_Row(turn, role, text, (role, text) in seen))
                seen.add((role, text))
            yield key, 0, *_repair_rows(rows, None, START, FINAL_PRICES, True, costs)

    sorted_df = keyed_df.repartition("key").sortWithinPartitions("key", *_SORT_COLUMNS)
    return _map_repair(sorted_df, repair_partition, is_whole=True)


def _repair_in_parts(keyed_df: DataFrame, settings: RepairSettings) -> DataFrame:
    def repair_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, part, rows, previous, *boundary_args in partition:
            previous_row = previous and _Row(
                previous["turn"], previous["role"], b"", False
            )
            yield key, part, *_repair_rows(
                [_Row(**row) for row in rows],
                previous_row,
                *boundary_args,
                settings.costs,
            )

    parts_df = _split_into_parts(keyed_df, settings.part_bytes)
    with_boundaries_df = parts_df.join(
        _compute_part_boundaries(parts_df, settings.costs), _PART_KEYS
    )
    repair_input_df = with_boundaries_df.select(
        *_PART_KEYS, "rows", "before", "state", "end_prices", "is_last"
    )
    return _map_repair(repair_input_df, repair_partition, is_whole=False)


def _split_into_parts(keyed_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts of ordered `rows`, flagging duplicates across the entire conversation."""
    offsets_df = stage(
        ordered_groups(stage(keyed_df), ["key"], _SORT_COLUMNS).running_sum(
            place=_size()
        )
    )
    hashed_df = offsets_df.withColumn(
        "content", F.concat(F.sha2("role", 256), F.sha2("text", 256))
    )
    counts_df = hashed_df.groupBy("key", "content").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    joined_df = join_sparse(
        hashed_df, counts_df.where(F.col("copies") > 1), ["key", "content"], "left"
    )
    row_struct = F.struct(
        *_SORT_COLUMNS,
        F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("is_repeat"),
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("place", row_struct.alias("row")))
    )["row"]
    return joined_df.groupBy(
        "key", F.floor(F.col("place") / part_bytes).alias("part")
    ).agg(sorted_rows.alias("rows"))


def _compute_part_boundaries(parts_df: DataFrame, costs: Costs) -> DataFrame:
    """Compute each part's preceding row (`before`), initial `state`, `end_prices` and `is_last` flag.

    Costs propagate backward through a conversation's parts, then states propagate forward. The route searches between
    the two passes run in parallel across parts.
    """

    def compute_cost_matrix(key: dict, part: int, rows: list[dict]) -> Iterator[tuple]:
        symbols = "".join(_Row(**row).symbol for row in rows)
        end_price_vectors = (
            [0 if state == end_state else math.inf for state in STATES]
            for end_state in STATES
        )
        costs_by_end_state = (
            [route.price for route in find_cheapest_routes(symbols, prices, costs)]
            for prices in end_price_vectors
        )
        yield key, part, symbols, list(zip(*costs_by_end_state, strict=True)), (
            rows[-1]["turn"],
            rows[-1]["role"][:1],
        )

    def propagate_prices(reversed_parts: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(reversed_parts, itemgetter(0)):
            prices = [
                route.price for route in find_cheapest_routes(END, FINAL_PRICES, costs)
            ]
            for index, (_, part, cost_matrix) in enumerate(group):
                yield key, part, prices if index else FINAL_PRICES, not index
                prices = [
                    min(map(add, transition_costs, prices))
                    for transition_costs in cost_matrix
                ]

    def find_exit_states(
        key: dict,
        part: int,
        symbols: str,
        end_prices: list,
        is_last: bool,
        last_row: dict,
    ) -> Iterator[tuple]:
        routes = find_cheapest_routes(symbols + END * is_last, end_prices, costs)
        yield key, part, end_prices, is_last, last_row, [
            route.state for route in routes
        ]

    def propagate_states(sorted_parts: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_parts, itemgetter(0)):
            previous_row, state = None, START
            for *fields, last_row, exit_states in group:
                yield *fields, previous_row, state
                previous_row, state = last_row, exit_states[state]

    def repartition_and_sort(df: DataFrame, order: Column) -> DataFrame:
        return df.repartition("key").sortWithinPartitions("key", order)

    row_type = "struct<turn: long, role: binary>"
    prices_schema = (
        f"{_KEY_FIELD}, part long, end_prices array<double>, is_last boolean"
    )
    costs_schema = f"{_KEY_FIELD}, part long, symbols string, costs array<array<double>>, last {row_type}"
    costs_df = stage(map_rows(parts_df, compute_cost_matrix, costs_schema))
    prices_df = map_partitions(
        repartition_and_sort(costs_df.select(*_PART_KEYS, "costs"), F.desc("part")),
        propagate_prices,
        prices_schema,
    )
    joined_df = costs_df.join(prices_df.hint("merge"), _PART_KEYS).select(
        *_PART_KEYS, "symbols", "end_prices", "is_last", "last"
    )
    exits_df = map_rows(
        joined_df,
        find_exit_states,
        f"{prices_schema}, last {row_type}, exits array<int>",
    )
    return stage(
        map_partitions(
            repartition_and_sort(exits_df, F.asc("part")),
            propagate_states,
            f"{prices_schema}, before {row_type}, state int",
        )
    )


def _repair_rows(
    rows: list[_Row],
    previous_row: _Row | None,
    state: int,
    end_prices: Sequence[float],
    is_last: bool,
    costs: Costs,
) -> tuple:
    """Repair consecutive rows and return their `COUNT_COLUMNS` values, audit and repaired turns."""
    route = find_cheapest_routes(
        "".join(row.symbol for row in rows) + END * is_last, end_prices, costs
    )[state]
    fault_counts = Counter(row.fault for row in rows)
    adjacent_pairs = list(pairwise([previous_row, *rows] if previous_row else rows))
    gaps = sum(
        max(right.turn - left.turn - 1, 0)
        for left, right in adjacent_pairs
        if left.turn is not None
    )
    illegal_count = sum(
        left.initial + right.initial not in _VALID_ROLE_TRANSITIONS
        for left, right in adjacent_pairs
    )
    cost = int(route.price - end_prices[route.state])
    counts = (
        min(gaps, _MAX_COUNT),
        fault_counts["blank"],
        fault_counts["duplicate"],
        fault_counts["truncated"],
        illegal_count,
        cost,
    )
    return *counts, route.edits, list(_apply_edits(rows, route.edits, state))


def _apply_edits(
    rows: Iterable[_Row], edits: str, state: int
) -> Iterator[tuple[bytes, bytes]]:
    next_row = partial(next, iter(rows))
    for edit in edits:
        row = None if edit == auction.INSERT else next_row()
        if edit == auction.KEEP:
            state = auction.state_after_keep(state, row.initial)
            yield row.role, row.text
        elif edit != auction.DELETE:
            state = auction.state_after_turn(state)
            yield _PREVIOUS_ROLE_BY_STATE[state], row.text if row else b""


def _map_repair(
    df: DataFrame,
    repair_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    is_whole: bool,
) -> DataFrame:
    repaired_df = map_partitions(
        df,
        repair_fn,
        _REPAIRED_SCHEMA,
        lambda row: sum(len(text) + _ROW_OVERHEAD_BYTES for _, text in row[-1]),
    )
    turns = F.col("turns").cast("array<struct<role: string, text: string>>")
    return repaired_df.select(
        "key.conv_id",
        "part",
        F.lit(is_whole).alias("is_whole"),
        *COUNT_COLUMNS,
        "audit",
        turns,
    )
