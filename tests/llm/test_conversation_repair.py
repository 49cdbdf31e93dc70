"""Repairs of conversations, held against trying all edits, and the faults of turns made up for the test."""

import random
import re
import time
from functools import cache

from wattlens.llm.conversation_repair import cheapest_edits, lower_bounds, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def best_edits(roles, faults):
    """The least pair of cost and letters, from all ways to edit the turns."""

    @cache
    def rest(row, state, inserts):
        ways = [(0, "")] if row == len(roles) and state in "^a" else []

        def go(letter, cost, *after):
            if found := rest(*after):
                ways.append((cost + found[0], letter + found[1]))

        fit = {"^": "u", "s": "u", "u": "a", "a": "u"}[state]
        if inserts:
            go("I", 2, row, fit, inserts - 1)
        if row < len(roles):
            go("D", 3, row + 1, state, 3)
            if faults[row] not in "bd":
                cut = faults[row] == "t"
                if state + roles[row] in ("^s", "^u", "su", "ua", "au"):
                    go("K", cut, row + 1, roles[row], 3)
                go("R", 2 + cut, row + 1, fit, 3)
        return min(ways, default=None)

    return rest(0, "^", 3)


def test_edits_are_the_cheapest_and_least():
    pick = random.Random(5)
    for _ in range(4000):
        many = pick.randint(0, 9)
        roles, faults = "".join(pick.choices("uuuaaasx ", k=many)), "".join(pick.choices("-----tbd", k=many))
        assert cheapest_edits(roles, faults) == best_edits(roles, faults), (roles, faults)


def test_long_conversation():
    pick = random.Random(6)
    roles = "".join(pick.choice("uuu") if pick.random() < 0.1 else "ua"[i % 2] for i in range(3000) if pick.random() > 0.05)
    faults = "".join(pick.choices("-tbd", [17, 1, 1, 1], k=len(roles)))
    begin = time.monotonic()
    cost, audit = cheapest_edits(roles, faults)
    assert time.monotonic() - begin < 60
    assert len(audit) - audit.count("I") == len(roles)
    forced, _, run, later = lower_bounds(roles, faults)[0]
    assert forced + run + later <= cost


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Yes, and"), (1, 6, "user", " \n"),
        (2, None, None, None), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"),
        (3, 0, "user", "a.\n\t"), (3, 1, "assistant", "b?" + "c" * 100_000 + "!"),
        (4, None, "assistant", "cut,"), (4, None, "assistant", "cut,"),
        (None, 7, "user", "..."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS said", "2 AS gaps")
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(turns).collect()}
    assert got[1] == (2, 1, 1, 1, 1, 7, "KKDKD", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Yes, and")])
    assert got[2] == (0, 1, 1, 0, 2, 8, "DKDI", [("user", "Why?"), ("assistant", "")])
    assert got[3] == (0, 0, 0, 0, 0, 0, "KK", [("user", "a.\n\t"), ("assistant", "b?" + "c" * 100_000 + "!")])
    assert got[4] == (0, 0, 1, 1, 1, 6, "DD", [])
    assert got[None] == (0, 0, 0, 0, 0, 2, "KI", [("user", "..."), ("assistant", "")])
    for *_, audit, repaired in got.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
