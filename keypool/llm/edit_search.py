"""The cheapest edits that make a sequence of chat turns well formed.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user's and an assistant's turn.  Turns are read one after the other, and
what was written last is the state.  The pairs (turns read, state) form a
lattice whose steps are edits:

====== ===== ========================================================
letter cost  edit
====== ===== ========================================================
K      0     keep the turn
R      3     keep its text under the role that is due
D      4     delete it; the only edit of a blank or repeated turn
I      3     insert an empty turn of the role that is due
====== ===== ========================================================

A truncated turn that is not deleted costs 3 more.  Among the cheapest edits
those whose letters come first in ASCII order are chosen.

A turn is given as two characters: the role's initial (``x`` for any but s, u
and a) and its fault (``b`` blank, ``d`` repeated, ``t`` truncated, ``-`` none).
"""

from __future__ import annotations

import heapq
import math
from functools import cache, lru_cache

START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # nothing written yet, or the role written last
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
INSERTS = [(state, DUE[state], 3, "I") for state in STATES]

Edits = tuple[int, str]  # cost and letters


@cache
def edits(turn: str) -> list[tuple[int, int, int, str]]:
    """All edits of a turn as (state before, state after, cost, letter)."""
    initial, fault = turn
    found = [(state, state, 4, "D") for state in STATES]
    if fault not in "bd":
        extra = 3 if fault == "t" else 0
        found += [(state, DUE[state], 3 + extra, "R") for state in STATES]
        found += [(state, KEEPS[state, initial], extra, "K") for state in STATES if (state, initial) in KEEPS]
    return found


def steps(turns: str, node: tuple[int, int], back: bool) -> list[tuple[tuple[int, int], int, str]]:
    """Neighbours of a node after it, or before it if ``back``, with cost and letter."""
    read, state = node
    at = read - back
    moves = [(read, INSERTS)]
    if 0 <= at < len(turns) // 2:
        moves.append((read + (-1 if back else 1), edits(turns[2 * at : 2 * at + 2])))
    own, other = (1, 0) if back else (0, 1)
    return [((there, move[other]), move[2], move[3]) for there, found in moves for move in found if move[own] == state]


def cheapest_edits(turns: str, start: int, end: int) -> Edits | None:
    """The cheapest way from ``start`` before all turns to ``end`` after them, if any.

    Dijkstra's search from both sides.  It goes on while a path as cheap as the
    best could still be unseen, so every equally cheap crossing is finished and
    the least letters are among them.  Nodes of equal cost are visited in the
    order in which turns are passed, as keeping a turn can cost nothing.
    """
    count = len(turns) // 2
    origins = [(0, start), (count, end)]
    labels: list[dict] = [{origins[0]: (0, "")}, {origins[1]: (0, "")}]
    heaps: list[list] = [[(0, 0, "", origins[0])], [(0, 0, "", origins[1])]]
    best = 0 if origins[0] == origins[1] else math.inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        own, other = labels[back], labels[not back]
        cost, _, letters, node = heapq.heappop(heaps[back])
        if own[node] != (cost, letters):
            continue
        for there, price, letter in steps(turns, node, back):
            label = (cost + price, letter + letters if back else letters + letter)
            if there not in own or label < own[there]:
                own[there] = label
                heapq.heappush(heaps[back], (label[0], count - there[0] if back else there[0], label[1], there))
                if there in other:
                    best = min(best, label[0] + other[there][0])
    if best == math.inf:
        return None
    crossings = labels[0].keys() & labels[1].keys()
    return best, min(labels[0][n][1] + labels[1][n][1] for n in crossings if labels[0][n][0] + labels[1][n][0] == best)


@lru_cache(maxsize=50_000)
def part_edits(turns: str, first: bool) -> list[tuple[int, int, int, str]]:
    """(start, end, cost, letters) between all states; only from START if ``first``."""
    found = [(start, end, cheapest_edits(turns, start, end)) for start in ([START] if first else STATES) for end in STATES]
    return [(start, end, *made) for start, end, made in found if made]


def extended(reached: dict[int, Edits], part: list[tuple[int, int, int, str]]) -> dict[int, Edits]:
    """The cheapest edits to each state after one more part of a conversation."""
    costs: dict[int, int] = {}
    for start, end, cost, _ in part:
        if start in reached:
            costs[end] = min(costs.get(end, reached[start][0] + cost), reached[start][0] + cost)
    joined = lambda end: (reached[s][1] + letters for s, e, cost, letters in part if e == end and s in reached and reached[s][0] + cost == costs[end])
    return {end: (cost, min(joined(end))) for end, cost in costs.items()}
