"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from tilecat.llm import conversations

ORDERS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        core = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least (cost, edits) and its lines, by a shortest-path search."""
    marks, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, before, lines = heapq.heappop(heap)
        if at == len(rows) and before in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (at, before) in done:
            continue
        done.add((at, before))
        ways = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, before, lines))
            if marks[at] in ("", "truncated"):
                extra, text = 5 * bool(marks[at]), rows[at][2]
                ways += [(extra + 1, "R", at + 1, role, text) for role in ("user", "assistant")]
                ways.append((extra, "K", at + 1, rows[at][1] or "", text))
        for more, edit, then, role, text in ways:
            if (before, role[:1]) in ORDERS:
                heapq.heappush(heap, (cost + more, edits + edit, then, role[:1], (*lines, f"{role}:{text}")))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    table, want = [], {}
    for conv in [*range(150), None]:
        rows, turn = [], rng.choice([0, 5, None])
        for _ in range(rng.randint(1, 14)):
            text = rng.choice(["Yes.", "Fine!", "cut of", " ", None, "", f"What {rng.random()}? "])
            rows.append((turn, rng.choice(["user", "assistant", "system", "tool", None]), text))
            turn = (turn if turn is not None else -1) + rng.choice([1, 1, 1, 3])
        table += [(conv, *r) for r in rows]
        turns = {r[0] for r in rows} - {None}
        initials = [(r[1] or "")[:1] for r in rows]
        marks, (cost, edits, text) = faults(rows), cheapest(rows)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        want[conv] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[marks.count(k) for k in ("blank", "duplicate", "truncated")],
                      illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())
    df = spark.createDataFrame(table, "conv_id long, turn long, role string, text string").repartition(7)
    asked = spark.createDataFrame([(c,) for c in [*want, 999, 999]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(df, asked).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == want | {999: empty}


def test_a_long_conversation_is_parsed_in_parts(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}{'.' if i % 5 else ''}") for i in range(3000)]
    rows += [(7, 3000, "user", "Turn 1."), (7, 3001, "assistant", "Turn 1."), (8, 0, "user", "Alone.")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    parts = conversations.parse_intervals(df)
    assert parts.where("conv_id = 7").count() > 1
    got = {r.conv_id: r for r in conversations.plan_repairs(df).collect()}
    mine = [r[1:] for r in rows if r[0] == 7]
    cost, edits, text = cheapest(mine)
    assert (got[7].cost, got[7].audit, got[7].gaps, got[7].duplicate, got[7].truncated) == (cost, edits, 0, 1, 600)
    repaired = conversations.apply_repairs(df, conversations.plan_repairs(df)).where("conv_id = 7").orderBy("place").collect()
    assert "\n".join(f"{r.role}:{r.text}" for r in repaired) == text


def test_no_turns(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(nothing, nothing).count() == 0
