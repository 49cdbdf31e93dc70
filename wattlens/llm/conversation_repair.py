"""Faults of conversations and their cheapest repair.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant. Turns may be kept (K), deleted (D)
or given the role that fits (R), and empty turns inserted (I).

The edits are found by iterative deepening A*: a depth-first search tries the
edits in the order of their letters and gives up where the cost so far and a
lower bound of the rest pass the budget. The budget grows until a way through
is found, so the first one is the cheapest, and the least of these as text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Role initials that may follow a role's initial ("^" is the beginning), and the one that an inserted or changed turn takes there.
FOLLOWERS = {"^": "su", "s": "u", "u": "a", "a": "u"}
FITTING = {"^": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
KEEP, CHANGE, INSERT, DELETE, TRUNCATED = 0, 2, 2, 3, 1
PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<row: int, role: string>>"


def lower_bounds(roles: str, faults: str) -> list[tuple[int, str, int, int]]:
    """For the turns from each place on: what their faults cost, the first role that stays, wrong steps right after it, and the cost of later ones.

    An edit mends at most two neighbouring wrong steps, so a run of ``k`` costs at least ``2 * ceil(k / 2)``.
    """
    bounds = [(0, "$", 0, 0)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        forced, first, run, later = bounds[-1]
        if fault in "bd":
            bounds.append((forced + DELETE, first, run, later))
            continue
        forced += TRUNCATED * (fault == "t")
        if first in FOLLOWERS.get(role, "") or (first == "$" and role == "a"):
            bounds.append((forced, role, 0, later + run + run % 2))
        else:
            bounds.append((forced, role, run + 1, later))
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the edits for turns with these role initials and faults (blank, duplicate, truncated or ``-``).

    Memory and time grow with the turns and with how far the lower bound lies below the cost.
    """
    bounds, many = lower_bounds(roles, faults), len(roles)

    def least(row: int, state: str) -> int:
        forced, first, run, later = bounds[row]
        run += not (first in FOLLOWERS[state] or (first == "$" and state in "^a"))
        return forced + run + run % 2 + later

    def edits(row: int, state: str):
        if row < many:
            yield "D", DELETE, row + 1, state
        yield "I", INSERT, row, FITTING[state]
        if row < many and faults[row] not in "bd":
            extra = TRUNCATED * (faults[row] == "t")
            if roles[row] in FOLLOWERS[state]:
                yield "K", KEEP + extra, row + 1, roles[row]
            yield "R", CHANGE + extra, row + 1, FITTING[state]

    failed: dict[tuple[int, str], int] = {}  # the largest budget that is known not to suffice

    def search(budget: int) -> str | None:
        path, letters = [(0, "^", budget, edits(0, "^"))], []
        while path:
            row, state, left, choices = path[-1]
            if row == many and state in "^a":
                return "".join(letters)
            for letter, cost, after, role in choices:
                rest = left - cost
                if rest >= least(after, role) and rest > failed.get((after, role), -1):
                    letters.append(letter)
                    path.append((after, role, rest, edits(after, role)))
                    break
            else:
                failed[row, state] = max(left, failed.get((row, state), -1))
                path.pop()
                if letters:
                    letters.pop()
        return None

    budget = least(0, "^")
    while (found := search(budget)) is None:
        budget += 1
    return budget, found


def repaired_turns(roles: str, audit: str) -> list[dict]:
    """The turns after the edits: the ``row`` each comes from (null if inserted) and its new ``role`` (null if kept)."""
    out, row, state = [], 0, "^"
    for letter in audit:
        if letter != "D":
            state = roles[row] if letter == "K" else FITTING[state]
            out.append({"row": None if letter == "I" else row, "role": None if letter == "K" else NAMES[state]})
        row += letter != "I"
    return out


def planned_repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    rows = []
    for r, f in zip(roles, faults):
        wrong = sum(r[i : i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1))
        cost, audit = cheapest_edits(r, f)
        rows.append((f.count("b"), f.count("d"), f.count("t"), wrong, cost, audit, repaired_turns(r, audit)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def _fault(text: Column, again: Column) -> Column:
    seen = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(seen == "", "b").when(again, "d").when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "t").otherwise("-")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the ``repaired`` turns (``role``, ``text``) with the ``cost`` and the ``audit`` letters of the edits.

    A turn is ``blank`` without any text, else ``duplicate`` if its role and
    text came before, else ``truncated`` if it doesn't end a sentence. Blank
    and duplicate turns are always deleted. ``gaps`` counts missing turn
    numbers and ``illegal`` wrong steps from role to role. Turns are ordered
    by ``turn``, nulls first, and by role and text where it repeats. Null
    roles and texts are one space. Rows without a conversation form one
    together. A conversation is searched in one task; its texts stay in Spark.
    """
    named = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")
    ).repartition("conversation")
    copy = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn"))
    said = F.struct("turn", "role", "text", (copy > 1).alias("again"))
    chats = named.select("conversation", said.alias("said")).groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))

    initials = F.array_join(F.transform("said", lambda s: F.rpad(s["role"], 1, " ")), "")
    faults = F.array_join(F.transform("said", lambda s: _fault(s["text"], s["again"])), "")
    numbers = F.array_distinct(F.array_compact("said.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    planned = chats.select("conversation", "said", gaps.alias("gaps"), F.pandas_udf(planned_repairs, PLAN)(initials, faults).alias("plan"))

    def source(t: Column) -> Column:
        return F.get(F.col("said"), t["row"])

    repaired = F.transform("plan.turns", lambda t: F.struct(F.coalesce(t["role"], source(t)["role"]).alias("role"), F.coalesce(source(t)["text"], F.lit("")).alias("text")))
    return planned.select(F.col("conversation").alias(conversation), "gaps", *[f"plan.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")], repaired.alias("repaired"))
