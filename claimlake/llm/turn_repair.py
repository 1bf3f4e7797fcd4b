"""Mending conversations whose turns are missing, repeated, cut off or out of turn.

A mended conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn.  The cheapest edits that lead there are
found by iterative deepening: a depth-first search tries edits in the order of
their letters under a cost bound that grows by one until something is found,
and remembers from which states a budget did not suffice.  The first way found
is the cheapest and, among equals, the first by its letters.

Turns are searched a few at a time from the end, so a long conversation costs
no more per turn than a short one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of the edits: delete, insert, keep, give another role.
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
#: What a truncated turn costs if it stays.
CUT_OFF = 5
#: Turns per search.
SEARCHED = 24

#: Where a mended conversation stands: before any turn, after the system's, the user's or the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NAMES = {"u": "user", "a": "assistant"}
#: Cheapest cost and insertions that complete a conversation after its last turn.
COMPLETED = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}

BLANKS = r"\x20\x09-\x0D"
FINE, BLANK, TRUNCATED, DUPLICATE = "fbtd"


def cheapest_edits(turns: list[str], start: int, after: dict[int, int]) -> tuple[int, str, int]:
    """Cost, letters and last state of the cheapest edits of ``turns``; ``after`` is the cost of what follows, by state.

    A turn is its fault and the first letter of its role.
    """
    forced = [0] * (len(turns) + 1)  # a turn with a fault costs at least its deletion
    for k in range(len(turns) - 1, -1, -1):
        forced[k] = forced[k + 1] + (DELETE if turns[k][0] != FINE else 0)
    least = min(after.values())
    failed: dict[tuple[int, int], int] = {}

    def search(k: int, state: int, budget: int) -> tuple[str, int] | None:
        if k == len(turns):
            return ("", state) if after[state] <= budget else None
        if forced[k] + least > budget or failed.get((k, state), -1) >= budget:
            return None
        fault, role = turns[k][0], turns[k][1:]
        stays = CUT_OFF if fault == TRUNCATED else 0
        wanted = STEPS[state, WANTED[state]]
        ways = [("D", DELETE, k + 1, state), ("I", INSERT, k, wanted)]
        if fault in (FINE, TRUNCATED):
            if (state, role) in STEPS:
                ways.append(("K", KEEP + stays, k + 1, STEPS[state, role]))
            ways.append(("R", REROLE + stays, k + 1, wanted))
        for letter, cost, following, reached in ways:
            if cost <= budget and (found := search(following, reached, budget - cost)):
                return letter + found[0], found[1]
        failed[k, state] = budget
        return None

    bound = forced[0] + least
    while not (found := search(0, start, bound)):
        bound += 1
    return bound, *found


def repair(turns: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    after = {state: cost for state, (cost, _) in COMPLETED.items()}
    letters = {state: text for state, (_, text) in COMPLETED.items()}
    for at in reversed(range(0, len(turns), SEARCHED)):
        states = range(4) if at else [START]
        found = {state: cheapest_edits(turns[at : at + SEARCHED], state, after) for state in states}
        after = {state: cost for state, (cost, _, _) in found.items()}
        letters = {state: _Joined(text, letters[reached]) for state, (_, text, reached) in found.items()}
    return after[START], str(letters[START])


class _Joined:
    """Letters and what follows them, put together once at the end."""

    def __init__(self, text: str, rest: str | _Joined):
        self.text, self.rest = text, rest

    def __str__(self) -> str:
        parts, node = [], self
        while isinstance(node, _Joined):
            parts.append(node.text)
            node = node.rest
        return "".join(parts) + node


def applied(turns: list[str], letters: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the mended conversation, the turn it comes from (-1: none) and its new role (None: unchanged)."""
    rows, roles, k, state = [], [], 0, START
    for letter in letters:
        if letter != "D":
            role = turns[k][1:] if letter == "K" else WANTED[state]
            state = STEPS[state, role]
            rows.append(-1 if letter == "I" else k)
            roles.append(None if letter == "K" else NAMES[role])
        k += letter != "I"
    return rows, roles


REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, rows array<int>, roles array<string>"


def _repaired(conversations: pd.Series) -> pd.DataFrame:
    """Each turn comes as its fault, 32 digits that stand for role and text, and its role's first letter."""
    out = []
    for coded in conversations:
        seen: set[str] = set()
        turns = []
        for turn in coded:
            fault, content, role = turn[0], turn[1:33], turn[33:]
            turns.append((DUPLICATE if fault != BLANK and content in seen else fault) + role)
            seen.add(content)
        faults = "".join(t[0] for t in turns)
        illegal = sum(a[1:] + b[1:] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, letters = repair(turns)
        counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
        out.append((*counts, illegal, cost, letters, *applied(turns, letters)))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "rows", "roles"])


def coded_turn(role: Column, text: Column) -> Column:
    """What the search needs to know of a turn, in a few bytes."""
    fault = F.when(~text.rlike(f"[^{BLANKS}]"), BLANK).when(text.rlike(rf"[.!?][{BLANKS}]*\z"), FINE).otherwise(TRUNCATED)
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(fault, content, F.substring(role, 1, 1))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults, edits and mended turns.

    * ``gaps``: turn numbers missing between the smallest and the largest;
    * ``blank``, ``duplicate``, ``truncated``: turns without any character but
      blanks, with role and text of an earlier turn, and without a full stop,
      exclamation or question mark at the end; a turn counts once, in this order;
    * ``illegal``: neighbouring turns that may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits, by their letters (D delete,
      I insert, K keep, R give another role).  Blank and duplicate turns are
      always deleted;
    * ``turns``: role and text of the mended conversation.

    Turns are ordered by ``turn``, null first, equal numbers by role and text.
    A null role or text counts as one space; a row without either adds no turn
    and only makes its conversation known.  Rows without a conv_id make up one
    conversation.  Other columns are ignored.  A conversation is one row while
    it is mended, so its texts must fit in a task.
    """
    some = F.col("role").isNotNull() | F.col("text").isNotNull()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turn = F.struct(F.col("turn").isNotNull(), "turn", role.alias("role"), text.alias("text"))
    known = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(some, turn))).alias("old"))
    numbers = F.filter(F.transform("old", lambda t: t["turn"]), lambda n: n.isNotNull())
    found = known.select(
        "conv_id",
        "old",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"),
        F.pandas_udf(_repaired, REPAIR)(F.transform("old", lambda t: coded_turn(t["role"], t["text"]))).alias("found"),
    )
    mended = F.transform(
        "found.rows",
        lambda row, k: F.struct(
            F.coalesce(F.get("found.roles", k), F.get("old", row)["role"]).alias("role"),
            F.coalesce(F.get("old", row)["text"], F.lit("")).alias("text"),
        ),
    )
    return found.select("conv_id", "gaps", *[f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")], mended.alias("turns"))
