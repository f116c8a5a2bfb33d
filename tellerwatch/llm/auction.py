"""Find the minimum-cost edits that make a conversation's roles alternate, using a shortest-path auction algorithm.

The lattice has one layer per row and, in each layer, one node per state of the pattern (s?(ua)+)? over the initials of
system, user and assistant. Keep, Rerole and Delete advance to the next layer; Insert stays in the same layer. Each row
is encoded as one *symbol*: its role's initial (`o` for any other role), in upper case if the row is truncated; or `x`
if the row must be deleted.

The search follows Bertsekas ("An auction algorithm for shortest paths", 1991). It maintains a price for each node and
a single path. If the path's last node has a *tight* arc, one whose cost equals the price drop along it, the path is
extended. Otherwise that node's price is raised until it has one, and the path is contracted.

Auction runtime is quadratic in the path length, so the input is split into segments of a few rows that are solved from
last to first, each using the next segment's start prices as its end prices. This takes linear time and lets distant
segments be processed by different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
UNWANTED, END = "x", "$"
DELETE, INSERT, KEEP, REROLE = "DIKR"

Prices = tuple[float, ...]

FINAL_PRICES: Prices = (0,) * len(STATES)

_SEGMENT_ROWS = 5


class Costs(NamedTuple):
    """The cost of each edit, plus the penalty for a truncated row that is not deleted. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Route(NamedTuple):
    """The cheapest route from a state: its total `price`, the initials of its `edits`, and its final `state`."""

    price: float
    edits: str
    state: int


class _Arc(NamedTuple):
    edit: str
    cost: int
    head: int


def find_cheapest_routes(
    symbols: str, end_prices: Sequence[float], costs: Costs
) -> list[Route]:
    """Return the cheapest route through `symbols` from each state, given each final state's cost in `end_prices`.

    Ties are broken by the lexicographic order of the edits. An infinite end price excludes that final state.
    """
    prices, segment_routes = tuple(end_prices), []
    for end in range(len(symbols), 0, -_SEGMENT_ROWS):
        min_price = min(prices)
        relative_prices = tuple(price - min_price for price in prices)
        segment_routes.append(
            _run_auction(
                symbols[max(end - _SEGMENT_ROWS, 0) : end], relative_prices, costs
            )
        )
        prices = tuple(route.price + min_price for route in segment_routes[-1])

    def build_route(state: int) -> Route:
        price, edits = prices[state], []
        for routes in reversed(segment_routes):
            _, segment_edits, state = routes[state]
            edits.append(segment_edits)
        return Route(price, "".join(edits), state)

    return [build_route(state) for state in STATES]


def state_after_turn(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def state_after_keep(state: int, role_initial: str) -> int | None:
    """Return the state after a row that keeps its role, or None if the role is not allowed in `state`."""
    if (state, role_initial) == (START, "s"):
        return AFTER_SYSTEM
    return (
        state_after_turn(state)
        if role_initial == ("a" if state == AFTER_USER else "u")
        else None
    )


@lru_cache(1 << 16)
def _run_auction(symbols: str, end_prices: Prices, costs: Costs) -> tuple[Route, ...]:
    """Solve `find_cheapest_routes` for a short segment whose minimum end price is 0. All four origins share prices."""
    lattice = [
        [
            _Arc(edit, cost, layer * len(STATES) + head)
            for edit, cost, head in _outgoing_arcs(symbol, state, costs)
        ]
        for layer, symbol in enumerate(symbols)
        for state in STATES
    ]
    prices = _initial_prices(lattice, end_prices)
    routes = []
    for origin in STATES:
        if prices[origin] < math.inf:
            _bid(lattice, prices, origin)
        routes.append(_trace_route(lattice, prices, origin))
    return tuple(routes)


@cache
def _outgoing_arcs(symbol: str, state: int, costs: Costs) -> list[_Arc]:
    """Return a node's outgoing arcs sorted by edit, with head indices relative to the start of its layer."""
    insert_arc = _Arc(INSERT, costs.insert, state_after_turn(state))
    next_layer = len(STATES)
    if symbol == END:
        return (
            [_Arc("", 0, next_layer + state)]
            if state in (START, AFTER_ASSISTANT)
            else [insert_arc]
        )
    arcs = [_Arc(DELETE, costs.delete, next_layer + state), insert_arc]
    if symbol == UNWANTED:
        return arcs
    penalty = costs.truncated * symbol.isupper()
    keep_state = state_after_keep(state, symbol.lower())
    if keep_state is not None:
        arcs.append(_Arc(KEEP, penalty, next_layer + keep_state))
    return [
        *arcs,
        _Arc(REROLE, costs.rerole + penalty, next_layer + state_after_turn(state)),
    ]


def _initial_prices(lattice: list[list[_Arc]], end_prices: Prices) -> list[float]:
    """Initialize prices to 0 for nodes that can reach an allowed final state.

    Other nodes get an infinite price, since bidding from them would never terminate.
    """
    prices = [math.inf] * len(lattice) + list(end_prices)
    for layer_start in reversed(range(0, len(lattice), len(STATES))):
        for node in [layer_start + state for state in reversed(STATES)] * 2:
            if any(prices[arc.head] < math.inf for arc in lattice[node]):
                prices[node] = 0
    return prices


def _bid(lattice: list[list[_Arc]], prices: list[float], origin: int) -> None:
    """Raise `prices` in place until a path of tight arcs leads from `origin` to the last layer."""
    path = [origin]
    while (node := path[-1]) < len(lattice):
        best_price, _, head = min(
            (cost + prices[head], edit, head) for edit, cost, head in lattice[node]
        )
        if prices[node] == best_price:
            path.append(head)
        else:
            prices[node] = best_price
            if node != origin:
                path.pop()


def _trace_route(lattice: list[list[_Arc]], prices: list[float], origin: int) -> Route:
    """Reconstruct the route from `origin` by following each node's first tight arc.

    Every shortest path consists of tight arcs. The first tight arc cannot be a dead end, because the auction tried arcs
    in the same order and left every failed arc slack.
    """
    if prices[origin] == math.inf:
        return Route(math.inf, "", origin)
    node, edits = origin, ""
    while node < len(lattice):
        edit, _, node = next(
            arc for arc in lattice[node] if prices[node] == arc.cost + prices[arc.head]
        )
        edits += edit
    return Route(prices[origin], edits, node - len(lattice))
