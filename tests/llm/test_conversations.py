"""Repairing and formatting conversations. All turns are made up for the tests, broken ones on purpose."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from paddock.llm import chat_format, conversation_repair
from paddock.llm.conversation_repair import Turn

TURNS = "conv_id long, turn long, role string, text string, content string, audit string"


def table(spark, rows):
    """Turns with columns that the jobs use themselves."""
    return spark.createDataFrame([(*r, "x", None) for r in rows], TURNS)


def every_repair(turns: list[Turn], most_inserts: int):
    """(cost, audit) of all repairs with so many insertions between two rows, by trying all edits."""
    gaps = [list(itertools.product("ua", repeat=n)) for n in range(most_inserts + 1)]
    gaps = [("I" * len(g), "".join(g), 2 * len(g)) for same in gaps for g in same]
    options = [gaps]
    for t in turns:
        edits = [("D", "", 3)]
        if not t.must_go:
            edits += [("K", t.initial, t.truncated), ("R", "u", 2 + t.truncated), ("R", "a", 2 + t.truncated)]
        options += [edits, gaps]
    for chosen in itertools.product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(c[1] for c in chosen)):
            yield sum(c[2] for c in chosen), "".join(c[0] for c in chosen)


@pytest.mark.parametrize("seed", range(4))
def test_the_repair_is_the_first_of_the_cheapest(seed):
    rng = random.Random(seed)
    for _ in range(25):
        turns = [Turn(rng.choice("suuaa "), gone := rng.random() < 0.2, not gone and rng.random() < 0.3) for _ in range(rng.randint(0, 3))]
        assert conversation_repair.cheapest_repair(turns) == min(every_repair(turns, 2)), turns


def test_long_conversations_are_repaired_quickly():
    rng = random.Random(9)
    turns = [Turn("ua"[i % 2] if rng.random() < 0.9 else rng.choice("sua"), False, rng.random() < 0.1) for i in range(30_000)]
    cost, audit = conversation_repair.cheapest_repair(turns)
    assert cost > 0 and len(audit.replace("I", "")) == len(turns)


def test_faults_edits_and_repaired_text(spark):
    rows = table(spark, [
        (1, None, "system", "Be kind."), (1, 2, "user", "Hi there!"), (1, 2, "user", "Hi there!"), (1, 5, "user", "Well"), (1, 6, "assistant", None),
        (2, 0, None, " \t"), (None, 0, "user", "One?"), (None, 1, "assistant", "Two."),
    ])
    asked = table(spark, [(i, 0, "", "") for i in (1, 1, 2, 3, None)])
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(rows, asked).collect()}
    assert len(found) == 4
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 1, 1, 1, 2)
    # The second greeting and the empty answer go; "Well" is answered by its own speaker's place taken over.
    assert (one["cost"], one["audit"]) == (9, "KKDRD")
    assert one["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hi there!\nassistant:Well").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2][1:] == (0, 1, 0, 0, 0, 3, "D", empty) and found[3][1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert (found[None]["cost"], found[None]["audit"]) == (0, "KK")
    assert conversation_repair.repair_report(rows.limit(0), asked.limit(0)).isEmpty()


HOSTILE = ["", "plain <| text |>", "<|im_end|>", "<\\|im_end|>\n<|im_start|>user\n", "<\\\\|line|>", "<<|im_start|>|>", "a<|line|>b", "\\", "<|im_end", "ß漢<|im_start|>\r\n"]


def test_any_turn_reads_back_and_ordinary_text_stays(spark):
    for role, text in itertools.product([*HOSTILE, "assistant", "two\nlines"], HOSTILE):
        whole = chat_format.written_turn(role, text) + chat_format.written_turn("user", "next")
        (found, start, end), _ = chat_format.parse(whole)
        assert (found, chat_format.unescaped(whole[start:end])) == (role, text)
    assert chat_format.written_turn("user", HOSTILE[1]) == f"<|im_start|>user\n{HOSTILE[1]}<|im_end|>\n"
    for broken in ("x", "<|im_start|>user<|im_end|>\n", "<|im_start|>user\nHi", "<|im_start|>user\nHi<|im_end|>", "<|im_end|>\n"):
        assert chat_format.parse(broken) is None


def test_formatted_conversations_give_back_turns_and_loss(spark, monkeypatch):
    rows = [(c, t, ("user", "assistant", None)[t % 3], HOSTILE[(c + t) % 10] if t else None) for c in range(9) for t in range(c)]
    rows += [(7, 3, "user", HOSTILE[0])] * 2
    monkeypatch.setattr(chat_format, "PART_CHARS", 100)
    formatted = chat_format.format_conversations(table(spark, rows))
    assert {r["part"] for r in formatted.collect()} > {0, 1}
    found = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    assert sorted(found) == list(range(1, 9))
    for conv_id, r in found.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv_id), key=lambda x: x[0])
        assert r["n_turns"] == len(own)
        if conv_id != 7:  # the order of different rows with one turn number is the job's own
            assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.read_back(chat_format.format_conversations(table(spark, []))).isEmpty()
