"""The cheapest edits that make a run of chat turns alternate, found by iterative deepening.

A run is a string with one letter for each turn: ``s``, ``u`` or ``a`` for the first
letter of its role (``x`` for any other), in upper case if the text is cut off, and
``-`` for a turn that must go. Edits are letters too. Sorted as text they stand in
the order in which the search tries them: delete (``D``), insert an empty user or
assistant turn (``I``, ``J``), keep (``K``), and change the role to user or assistant
(``R``, ``S``).
"""

from __future__ import annotations

from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn left so far
ENDS = frozenset((START, ASSISTANT))  # where a conversation may stop
DELETE, INSERT, CHANGE, CUT_OFF = 3, 2, 2, 1  # costs; keeping is free
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}


def least_cost(turn: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    if turn == "-":
        return DELETE
    return min(DELETE, CHANGE * (turn in "xX") + CUT_OFF * turn.isupper())


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, before: int, after: frozenset[int], closed: bool) -> tuple[int, str] | None:
    """Cost and edits that lead from the turn ``before`` the run to one of ``after``; None if none do.

    Of equally cheap edits the first as text are returned. Depth-first search tries
    edits in that order under a cost bound that rises by one, so the first way
    through is the answer. A table keeps the largest budget that failed from each
    place. Unless ``closed``, the last edit belongs to the last turn, and inserts
    after it are left to the run that follows.
    """
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + least_cost(turn))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, budget: int) -> str | None:
        if at == len(turns) and (state in after or not closed):
            return "" if state in after else None
        if budget < least[at] or budget <= failed.get((at, state), -1):
            return None
        wanted, insert, change = (ASSISTANT, "J", "S") if state == USER else (USER, "I", "R")
        steps = [(INSERT, insert, at, wanted)]
        if at < len(turns):
            turn = turns[at]
            steps.insert(0, (DELETE, "D", at + 1, state))
            if turn != "-":
                extra = CUT_OFF * turn.isupper()
                kept = KEEPS.get((state, turn.lower()))
                if kept is not None:
                    steps.append((extra, "K", at + 1, kept))
                steps.append((CHANGE + extra, change, at + 1, wanted))
        for cost, edit, place, now in steps:
            if cost <= budget:
                rest = search(place, now, budget - cost)
                if rest is not None:
                    return edit + rest
        failed[at, state] = budget
        return None

    # Deleting all turns and adding a pair costs no more than this.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        edits = search(0, before, bound)
        if edits is not None:
            return bound, edits
    return None


def routes(turns: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a run between all turns that may stand before and after it.

    Each route is the turn before, the turn after, the cost and the edits. ``first``
    and ``last`` tell whether the run opens and closes its conversation.
    """
    found = []
    for before in (START,) if first else (START, SYSTEM, USER, ASSISTANT):
        if last:
            ends = [ENDS]
        else:  # nothing leads back to the start, and only a kept system turn leads past it
            reached = {START: (before == START), SYSTEM: before == SYSTEM or (before == START and "s" in turns.lower())}
            ends = [frozenset((end,)) for end in range(4) if reached.get(end, True)]
        for end in ends:
            route = cheapest_edits(turns, before, end, last)
            if route:
                found.append((before, min(end), *route))
    return found


def join_routes(runs: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[str]]:
    """Cost and edits, run by run, of the cheapest way through all runs of a conversation.

    Goes from the last run to the first and keeps the best way on from each turn. No
    edits of a run begin with those of another route that costs the same, so equal
    costs are settled by the run's own edits, then by the rank of what follows.
    """
    onward = {None: (0, 0)}  # cost and rank of the best way on
    chosen = []
    for number, run in enumerate(reversed(runs)):
        best: dict[int, tuple[int, str, int, int | None]] = {}
        for before, after, cost, edits in run:
            follows = None if number == 0 else after
            if follows in onward:
                more, rank = onward[follows]
                way = (cost + more, edits, rank, follows)
                if before not in best or way[:3] < best[before][:3]:
                    best[before] = way
        ranks = {key: rank for rank, key in enumerate(sorted({way[1:3] for way in best.values()}))}
        onward = {before: (way[0], ranks[way[1:3]]) for before, way in best.items()}
        chosen.append(best)
    turn, edits = START, []
    for best in reversed(chosen):
        edits.append(best[turn][1])
        turn = best[turn][3]
    return onward[START][0], edits
