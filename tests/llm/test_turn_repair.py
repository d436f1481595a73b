"""Conversation repair on made-up chat turns, against a search over all edits."""

import heapq
import random
import re

from airshed.llm import turn_repair
from airshed.llm.turn_search import join_routes, routes

LEGAL = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns):
    """The cheapest edits, first as text among equals, taken from a queue of all partial edits."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, edits
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(2, "I", at, roles + role) for role in "ua"]
        if at < len(turns):
            turn = turns[at]
            steps.append((3, "D", at + 1, roles))
            if turn != "-":
                steps.append((turn.isupper(), "K", at + 1, roles + turn.lower()))
                steps += [(2 + turn.isupper(), "R", at + 1, roles + role) for role in "ua"]
        for more, edit, place, now in steps:
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + more, edits + edit, place, now))


def test_edits_are_the_cheapest_however_a_conversation_is_cut():
    rng = random.Random(1)
    for _ in range(3000):
        turns = "".join(rng.choices("uasx-UASX", weights=[6, 6, 1, 1, 2, 1, 1, 1, 1], k=rng.randint(1, 9)))
        cuts = [0, *sorted(rng.sample(range(1, len(turns)), min(len(turns) - 1, rng.randint(0, 3)))), len(turns)]
        runs = [turns[a:b] for a, b in zip(cuts, cuts[1:])]
        cost, edits = join_routes([routes(run, i == 0, i == len(runs) - 1) for i, run in enumerate(runs)])
        assert (cost, "".join(edits).translate(str.maketrans("JS", "IR"))) == cheapest_by_search(turns), runs


def repaired(spark, turns):
    frame = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, number string")
    lined_up = turn_repair.line_up(frame)
    plans = turn_repair.plan_repairs(turn_repair.find_faults(lined_up))
    rows = turn_repair.apply_repairs(lined_up, plans).orderBy("conv_id", "number").collect()
    return {row.conv_id: row for row in plans.collect()}, [(row.conv_id, row.role, row.text) for row in rows]


def test_faults_and_edits_of_short_conversations(spark):
    plans, rows = repaired(spark, [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"), (1, 2, "assistant", "Yes?"), (1, 5, "user", "And then \n"),
        (2, None, None, None), (2, None, "user", "  "),
        (3, 0, "tool", "Out."), (3, 1, "assistant", "Done!"),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Why?")])
    first = plans[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 1, 1)
    assert (first.edits, first.cost) == ("KKDD", 6)  # as cheap as keeping the last turn and answering it
    assert (plans[2].blank, plans[2].edits, plans[2].gaps) == (2, "DD", 0)
    assert plans[3].edits == "RK" and plans[None].edits == "KKI"
    assert rows == [(None, "system", "Be kind."), (None, "user", "Why?"), (None, "assistant", ""),
                    (1, "user", "Hi."), (1, "assistant", "Yes?"),
                    (3, "user", "Out."), (3, "assistant", "Done!")]


def test_long_conversation_spans_many_runs(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Part {i}.") for i in range(1000)]
    broken = [turn for i, turn in enumerate(turns) if i != 501] + [(7, 900, "user", "Part 0.")] * 40
    plans, rows = repaired(spark, broken)
    plan = plans[7]
    # One missing answer is filled in, all repeated turns go.
    assert (plan.cost, plan.duplicate, plan.gaps, len(plan.edits)) == (2 + 3 * 40, 40, 1, 1040)
    assert [role for _, role, _ in rows] == ["user", "assistant"] * 500
    assert rows[501] == (7, "assistant", "") and rows[999] == (7, "assistant", "Part 999.")


def test_no_turns(spark):
    assert repaired(spark, [])[1] == []
