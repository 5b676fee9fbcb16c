"""Conversation repair against an exhaustive search and against a plain restatement on odd tables."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tallyline.llm import turn_repair
from tallyline.llm.turn_repair import CLOSE, START, crossings, repair_report, stretch_edits, turn_steps

WHITE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """All ways to edit ``turns`` (initial, fault) as a shortest-path search over whole audits."""
    ways = {("", ""): 0}
    nothing_after = lambda roles: re.fullmatch("(s?(ua)*u?)?", roles)
    insert = lambda ways: {(r + n, a + "I"): c + 5 for (r, a), c in ways.items() for n in "ua" if nothing_after(r + n)}
    for turn in [*turns, None]:
        for more in [insert(ways), insert(insert(ways))]:
            ways = more | ways
        if turn is None:
            break
        initial, fault = turn
        after = {}
        for (roles, audit), cost in ways.items():
            after[roles, audit + "D"] = cost + 2
            if fault != "2":
                extra = 5 if fault == "1" else 0
                for role, edit, price in [(initial, "K", 0), ("u", "R", 1), ("a", "R", 1)]:
                    if role != "o" and nothing_after(roles + role):
                        after[roles + role, audit + edit] = cost + price + extra
        ways = after
    return min((c, a) for (r, a), c in ways.items() if re.fullmatch("(s?(ua)+)?", r))


def solved(turns):
    steps = [*turn_steps("".join(i + f for i, f in turns)), CLOSE]
    states = crossings(steps, START, START)
    found = [table[a][b] for table, a, b in zip(steps, states, states[1:])]
    return sum(f[0] for f in found), "".join(f[1] for f in found)


def test_repairs_equal_exhaustive_search():
    kinds = list(product("suao", "012"))
    pick = random.Random(1)
    cases = [[], *[[k] for k in kinds], *[list(p) for p in product(kinds, repeat=2)]]
    cases += [[pick.choice(kinds) for _ in range(pick.choice([3, 4]))] for _ in range(150)]
    for case in cases:
        assert solved(case) == cheapest(case), case


def restated(rows):
    """The report of one conversation, with the audit found by :func:`solved`."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    numbers = [t for known, t, _, _ in rows if known]
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        visible = text.rstrip(WHITE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "o", {None: "0", "truncated": "1"}.get(fault, "2")))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = solved(turns)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        _, _, role, text = next(left) if edit != "I" else (0, 0, "", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        lines.append(f"{role}:{text}")
        last = role[0]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [3, 10_000])
def test_report_equals_restatement(spark, monkeypatch, stretch):
    """Made-up turns: odd roles, blanks, repeats, equal and missing numbers, clashing column names."""
    monkeypatch.setattr(turn_repair, "TURNS_PER_STRETCH", stretch)
    pick = random.Random(7)
    conversations = {}
    for conv in [None, *range(60)]:
        size = 40 if conv == 3 else pick.randrange(1, 9)
        conversations[conv] = [
            (pick.choice([None, 7, *range(12)]) if pick.random() < 0.3 else i, pick.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             pick.choice(["Yes.", "No!", "Cut", "Done. \n", "", None, "\t", f"Turn {i}.", f"Turn {i}?"])) for i in range(size)]
    rows = [(c, *turn, 1, "x") for c, turns in conversations.items() for turn in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, fault string")
    found = {r[0]: tuple(r[1:]) for r in repair_report(table).collect()}
    assert found == {c: restated(turns) for c, turns in conversations.items()}


def test_empty_table_gives_no_rows(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_edits_name_inserts_before_their_turn():
    assert stretch_edits("u0u0", START, turn_repair.USER) == ["D", "K"]
    assert stretch_edits("s0a0", START, turn_repair.ASSISTANT) == ["R", "K"]
    assert stretch_edits("a0", START, turn_repair.ASSISTANT) == ["IK"]
