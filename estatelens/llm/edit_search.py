"""The cheapest way to turn a row of chat turns into a well-formed conversation.

A conversation is well-formed if its roles read ``system? (user assistant)+``, or if it is empty.
Between two turns, what matters of all that came before is only the last role.
So turns and last roles span a lattice, in which each edit is a step, and the
search runs from both of its ends at once.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

#: What may follow each last role; nothing has been said at first.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
PRECEDES = {role: [last for last, after in FOLLOWS.items() if role in after] for role in "sua"}
#: Keep or change the role of a turn, delete it, insert one without text.
KEEP, REROLE, DELETE, INSERT = (0, "K"), (1, "R"), (2, "D"), (5, "I")
#: Added to a truncated turn that stays.
TRUNCATED = 5
#: A turn that has to go.  Others are given by the initial of their role, in upper case if truncated.
BAD = "x"

#: Cost and edits from one last role to another, by both.
Table = dict[tuple[str, str], tuple[int, str]]


def _said(turn: str, role: str) -> tuple[int, str] | None:
    """The edit that makes ``turn`` one of ``role``, if there is any."""
    if turn == BAD or (role == "s" and turn.lower() != "s"):
        return None
    cost, edit = KEEP if turn.lower() == role else REROLE
    return cost + TRUNCATED * turn.isupper(), edit


def _onwards(turns: str, at: int, last: str):
    for role in FOLLOWS[last]:
        if role != "s":
            yield *INSERT, (at, role)
        if at < len(turns) and (edit := _said(turns[at], role)):
            yield *edit, (at + 1, role)
    if at < len(turns):
        yield *DELETE, (at + 1, last)


def _backwards(turns: str, at: int, last: str):
    for before in PRECEDES.get(last, []):
        if last != "s":
            yield *INSERT, (at, before)
        if at and (edit := _said(turns[at - 1], last)):
            yield *edit, (at - 1, before)
    if at:
        yield *DELETE, (at - 1, last)


class _Side:
    """One of the two searches: the best cost and edits for each place, and the places to go on from."""

    def __init__(self, start: tuple[int, str], ahead: bool):
        self.best, self.done, self.ahead, self.heap = {start: (0, "")}, set(), ahead, []
        self._add(0, start)

    def _add(self, cost: int, place: tuple[int, str]) -> None:
        # Of equally cheap places, those nearer to the start come first, since steps between them can be free.
        heappush(self.heap, (cost, place[0] if self.ahead else -place[0], place))

    def step(self, turns: str, other: _Side) -> int | None:
        """Go on from the cheapest place.  Returns the cost of the cheapest way that meets the other search."""
        place = heappop(self.heap)[2]
        if place in self.done:
            return None
        self.done.add(place)
        so_far, edits = self.best[place]
        met = [so_far + other.best[place][0]] if place in other.best else []
        for cost, edit, to in (_onwards if self.ahead else _backwards)(turns, *place):
            found = so_far + cost, edits + edit if self.ahead else edit + edits
            known = self.best.get(to)
            if known is None or found < known:
                self.best[to] = found
                if known is None or found[0] < known[0]:
                    self._add(found[0], to)
            if to in other.best:
                met.append(found[0] + other.best[to][0])
        return min(met, default=None)


def cheapest_edits(turns: str, first: str, last: str) -> tuple[int, str] | None:
    """Cost and edits that lead from the last role ``first`` before ``turns`` to ``last`` after them.

    Of equally cheap edits, these are the least in ASCII order.
    """
    ahead, back = _Side((0, first), True), _Side((len(turns), last), False)
    least = float("inf")
    while ahead.heap and back.heap and ahead.heap[0][0] + back.heap[0][0] <= least:
        side, other = (ahead, back) if ahead.heap[0][0] <= back.heap[0][0] else (back, ahead)
        met = side.step(turns, other)
        least = least if met is None else min(least, met)
    # All ways of that cost have met by now, each at a place that both searches know.
    ways = ((cost + back.best[place][0], edits + back.best[place][1]) for place, (cost, edits) in ahead.best.items() if place in back.best)
    return min(ways, default=None)


@lru_cache(20_000)
def edit_table(turns: str) -> Table:
    """The cheapest edits of ``turns`` for each last role before and after them."""
    ways = {(first, last): cheapest_edits(turns, first, last) for first in FOLLOWS for last in FOLLOWS if last or not first}
    return {ends: way for ends, way in ways.items() if way}


def _joined(left: Table, right: Table) -> Table:
    found: Table = {}
    for (first, middle), (cost, edits) in left.items():
        for (after, last), (more, others) in right.items():
            if middle == after:
                way = cost + more, edits + others
                found[first, last] = min(found.get((first, last), way), way)
    return found


def whole_conversation(tables: list[Table]) -> tuple[int, str]:
    """Cost and edits of a conversation given by the tables of its successive stretches."""
    while len(tables) > 1:
        pairs = [tables[k : k + 2] for k in range(0, len(tables), 2)]
        tables = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return min(tables[0]["", last] for last in ("", "a") if ("", last) in tables[0])


def illegal_pairs(initials: str) -> int:
    """How many neighbouring turns have roles that may not follow one another."""
    return sum(after not in FOLLOWS.get(before, "") for before, after in pairwise(initials))
