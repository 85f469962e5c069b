"""Conversations written with a chat template that a deterministic parser reads back unchanged.

The grammar is ``conversation = {"<|im_start|>" role newline text "<|im_end|>" newline}``. A turn is first
written as it is and parsed again. If the parser recovers anything else, because the content itself
holds control strings, these are escaped: ``<|im_end|>`` becomes ``<\\|im_end|>``, one that has backslashes
gets another, and the parser takes one away. Ordinary text thus stays as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.conversations import for_each_conversation, turns_in_order

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
CONTROL = re.compile(r"<(\\*)\|(im_start|im_end|line)\|>")
#: A conversation longer than this is cut between turns into several parts.
PART_CHARS = 1 << 20


def escaped(content: str) -> str:
    """Content with one more backslash in whatever looks like a control string."""
    return CONTROL.sub(r"<\\\1|\2|>", content)


def unescaped(content: str) -> str:
    """Content as it was before ``escaped``."""
    return CONTROL.sub(lambda m: f"<{m[1][1:]}|{m[2]}|>" if m[1] else "\n" if m[0] == LINE else m[0], content)


def parse(formatted: str) -> list[tuple[str, int, int]] | None:
    """(role, start of the text, its end) for each turn, or None if the string breaks the grammar."""
    turns, at = [], 0
    bare = (m for m in CONTROL.finditer(formatted) if not m[1] and m[0] != LINE)
    for opening in bare:
        closing = next(bare, None)
        header = formatted.find("\n", opening.end())
        if opening[0] != START or opening.start() != at or closing is None or closing[0] != END or not 0 <= header < closing.start():
            return None
        turns.append((unescaped(formatted[opening.end():header]), header + 1, closing.start()))
        at = closing.end() + 1
        if formatted[at - 1:at] != "\n":
            return None
    return turns if at == len(formatted) else None


def written_turn(role: str, text: str) -> str:
    """One turn in the template, escaped only if it would otherwise be read back differently."""
    for shown_role, shown_text in ((role, text), (role, escaped(text)), (escaped(role).replace("\n", LINE), escaped(text))):
        turn = f"{START}{shown_role}\n{shown_text}{END}\n"
        found = parse(turn)
        if found and len(found) == 1 and (found[0][0], unescaped(turn[found[0][1]:found[0][2]])) == (role, text):
            return turn
    raise ValueError(f"turn can't be written so that it reads back: {role[:50]!r}")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Training strings of conversations: conv_id, part, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored and null roles or texts count as
    empty. ``loss_spans`` holds start, end, start, end and so on, in code points of ``formatted``, of the
    texts whose role is ``learn_from``. Nearly all conversations have one part, number 0; parts of a
    conversation are neighbours, in order. Repeated rows are repeated turns.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))

    def render(conv_id: int | None, rows: Iterator[tuple]) -> Iterable[tuple]:
        part, formatted, length, spans = 0, [], 0, []
        for _, role, text in rows:
            turn = written_turn(role, text)
            if formatted and length + len(turn) > PART_CHARS:
                yield conv_id, part, "".join(formatted), spans
                part, formatted, length, spans = part + 1, [], 0, []
            if role == learn_from:
                end = length + len(turn) - len(END) - 1
                spans += [length + turn.index("\n") + 1, end]
            formatted.append(turn)
            length += len(turn)
        yield conv_id, part, "".join(formatted), spans

    ordered = turns_in_order(filled).select("conv_id", "role", "text")
    return for_each_conversation(ordered, render, "conv_id long, part long, formatted string, loss_spans array<long>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader recovers from formatted conversations, one row each.

    n_turns and turns_sha256 (of role, newline, text, newline for each turn) come from the parser;
    loss_chars and loss_sha256 from the text under the loss spans, unescaped. Lengths are in code
    points. The parts of a conversation must be neighbours, as ``format_conversations`` returns them.
    """

    def digest(conv_id: int | None, parts: Iterator[tuple]) -> Iterable[tuple]:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for _, whole, spans in parts:
            for role, start, end in parse(whole):
                turns.update(f"{role}\n{unescaped(whole[start:end])}\n".encode())
                n_turns += 1
            for start, end in zip(spans[::2], spans[1::2]):
                text = unescaped(whole[start:end])
                loss.update(text.encode())
                loss_chars += len(text)
            chars += len(whole)
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    return for_each_conversation(formatted.select("conv_id", "formatted", "loss_spans"), digest,
                                 "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
