"""The cheapest edits that make a conversation's turns alternate, found by branch and bound.

A repaired conversation is empty or has an optional system turn and then user and assistant turns in
pairs. Going through its rows, each one is kept (cost 0), given the role user or assistant (2) or deleted
(3), and empty turns may be inserted anywhere (2). Blank and repeated rows must be deleted; a row whose
text breaks off costs 1 more if it stays. An audit is the string of the edits' initials. Among the
cheapest repairs, the one whose audit comes first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.conversations import for_each_conversation, turns_in_order
from paddock.llm.tables import stored

SPACES = " \t\n\x0b\x0c\r"
INSERT_COST, REROLE_COST, DELETE_COST = 2, 2, 3
# What a repaired conversation ends with so far, and the state after each role that may follow.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
AFTER = ({"s": OPENED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
COMPLETE = (EMPTY, ANSWERED)


class Turn(NamedTuple):
    """What the search needs to know of a row."""

    initial: str
    must_go: bool
    truncated: bool


class Step(NamedTuple):
    """An edit, the row that comes next, the state then and the cost so far."""

    edit: str
    at: int
    state: int
    cost: int


def steps(turns: list[Turn], at: int, state: int, cost: int) -> Iterator[Step]:
    """All ways to go on, in ASCII order of their edits."""
    talk = AFTER[state].get("u", ANSWERED)  # the state after a user or assistant turn, whichever fits
    if at < len(turns):
        yield Step("D", at + 1, state, cost + DELETE_COST)
    yield Step("I", at, talk, cost + INSERT_COST)
    if at < len(turns) and not turns[at].must_go:
        stay = cost + turns[at].truncated
        if turns[at].initial in AFTER[state]:
            yield Step("K", at + 1, AFTER[state][turns[at].initial], stay)
        yield Step("R", at + 1, talk, stay + REROLE_COST)


def suffix_bounds(turns: list[Turn]) -> list[tuple[int, int, int, int]]:
    """Lower bounds, by row and state, on what the rest of a conversation costs.

    They are worked out from the last row back for conversations that have begun. A system turn that
    could open one saves no more than its deletion, and OPENED costs at least as much as ANSWERED.
    """
    asked, answered = INSERT_COST, 0
    bounds = [(0, answered, asked, answered)]
    for turn in reversed(turns):
        ask, answer = DELETE_COST + asked, DELETE_COST + answered
        if not turn.must_go:
            ask = min(ask, answered + turn.truncated + (0 if turn.initial == "a" else REROLE_COST))
            answer = min(answer, asked + turn.truncated + (0 if turn.initial == "u" else REROLE_COST))
        asked, answered = min(ask, INSERT_COST + answer), min(answer, INSERT_COST + ask)
        bounds.append((max(0, answered - DELETE_COST), answered, asked, answered))
    return bounds[::-1]


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the best repair.

    The first incumbent is the cost of always taking the step that looks cheapest. The search then goes
    depth first through all audits in ASCII order. It leaves a branch when the bound shows that it can't
    beat the incumbent, or when its node was reached before at no higher cost: the earlier audit also
    comes first. When the stack is empty, no better repair exists.
    """
    bounds = suffix_bounds(turns)
    here = Step("", 0, EMPTY, 0)
    while here.at < len(turns) or here.state not in COMPLETE:
        here = min(steps(turns, *here[1:]), key=lambda s: (s.cost + bounds[s.at][s.state], s.cost))
    least, audit = here.cost, None
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, Step("", 0, EMPTY, 0))]
    while stack:
        depth, (edit, at, state, cost) = stack.pop()
        total = cost + bounds[at][state]
        if total > least or (total == least and audit is not None) or reached.get((at, state), least + 1) <= cost:
            continue
        reached[at, state] = cost
        path[depth:] = [edit]
        if at == len(turns) and state in COMPLETE:
            least, audit = cost, "".join(path)
            continue
        stack += [(depth + 1, step) for step in reversed(list(steps(turns, at, state, cost)))]
    return least, audit


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the best repair of each conversation.

    ``turns`` has conv_id, turn, role and text; nulls in role or text count as empty and other columns are
    ignored. A row's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text seen
    earlier in the conversation) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``). ``gaps`` is the
    number of turn numbers missing between the least and the greatest, ``illegal`` that of neighbours whose
    roles can't follow one another. Only these features are shuffled, not the texts; a task keeps about
    200 bytes for each turn of the conversation it is at.
    """
    text = F.rtrim("text", F.lit(SPACES))
    features = with_content(turns).select("conv_id", "turn", "content", F.substring("role", 1, 1).alias("initial"), F.substring(text, -1, 1).alias("last"))

    def plan(conv_id: int | None, rows: Iterator[tuple]) -> Iterable[tuple]:
        seen, numbers, own = set(), set(), []
        blank = duplicate = truncated = 0
        for _, turn, content, initial, last in rows:
            fault = "blank" if not last else "duplicate" if content in seen else "truncated" if last not in ".!?" else ""
            blank, duplicate, truncated = blank + (fault == "blank"), duplicate + (fault == "duplicate"), truncated + (fault == "truncated")
            seen.add(content)
            if turn is not None:
                numbers.add(turn)
            own.append(Turn(initial, fault in ("blank", "duplicate"), fault == "truncated"))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        yield conv_id, gaps, blank, duplicate, truncated, illegal, *cheapest_repair(own)

    return for_each_conversation(turns_in_order(features), plan,
                                 "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def with_content(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text without nulls in the latter two, and a hash of both."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return filled.withColumn("content", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text; each one's rows are neighbours."""
    rows = with_content(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())

    def apply(conv_id: int | None, own: Iterator[tuple]) -> Iterable[tuple]:
        state, place = EMPTY, 0
        for edit in next(own)[3]:
            role, text = ("", "") if edit == "I" else next(own)[1:3]
            if edit == "D":
                continue
            if edit != "K":
                role = "user" if "u" in AFTER[state] else "assistant"
            state = AFTER[state][role[0]]
            yield conv_id, place, role, text
            place += 1

    ordered = turns_in_order(both, "is_turn").select("conv_id", "role", "text", "audit")
    return for_each_conversation(ordered, apply, "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` for each conv_id in ``conversations``, with the SHA-256 of its repaired turns.

    These are hashed as ``role:text`` joined by newlines. A conversation without rows, or one of which no
    row stays, has the hash of an empty string; the former has zeros and an empty audit.
    """
    plans = stored(plan_repairs(turns), "repair-plans")

    def digest(conv_id: int | None, rows: Iterator[tuple]) -> Iterable[tuple]:
        whole, between = hashlib.sha256(), ""
        for _, role, text in rows:
            whole.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv_id, whole.hexdigest()

    digests = for_each_conversation(repaired_turns(turns, plans).select("conv_id", "role", "text"), digest, "conv_id long, repaired_sha256 string")
    report = conversations.select(F.col("conv_id").alias("asked_id")).distinct()
    for part in (plans, digests):
        report = report.join(part, F.col("asked_id").eqNullSafe(part["conv_id"]), "left").drop("conv_id")
    nothing = hashlib.sha256(b"").hexdigest()
    return report.withColumnRenamed("asked_id", "conv_id").fillna(0, plans.columns[1:-1]).fillna({"audit": "", "repaired_sha256": nothing})
