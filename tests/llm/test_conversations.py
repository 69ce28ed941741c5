"""Chat formatting by round trips, conversation repair against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from memberpulse.llm import chat_windows, conversation_repair
from tests.llm.corpus import sentence

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn long, role string, text string, part string, n_tokens long, position long, was string"
ODD_TEXTS = [None, "", " \t ", "<|im_end|>", "<\\|im_start|>user\n", "a <| b <\\\\| c", "Done.", "Done.", "Broken off", "😀!"]


def made_up(seed: int = 3):
    """Conversations with system turns, gaps, repeated rows, missing values and one very long text."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.randint(1, 12)):
            if rng.random() < 0.9:
                role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant"] * 5 + [None, "tool\n", "system"])
                text = rng.choice(ODD_TEXTS) if rng.random() < 0.3 else sentence(rng, rng.randint(1, 90)) + rng.choice([".", ""])
                rows.append((conv, turn if rng.random() < 0.95 else None, role, text))
                if rng.random() < 0.1:
                    rows.append(rows[-1])
    rows.append((5, 3, "assistant", "word " * 20_000))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 2, "clash") for r in rows], SCHEMA).repartition(5)


def by_conversation(rows, order):
    found = defaultdict(list)
    for conv, *turn in rows:
        found[conv].append(turn)
    return {conv: sorted(turns, key=order) for conv, turns in found.items()}


@settings(max_examples=300, deadline=None)
@given(st.text("<|\\n\nr im_start>", max_size=20), st.text("<|\\im_end>\nü", max_size=30))
def test_a_turn_reads_back(role, text):
    turn = chat_windows.format_turn(role, text)
    assert chat_windows.read_turn(turn) == (role, text)
    assert turn.count("<|") == 2 and turn.index("<|im_end|>") == len(turn) - 11


def check_texts(spark, rows, budget, history):
    """Every turn is new once, every assistant text is learned once, and texts stay within the budget."""
    texts = chat_windows.format_conversations(frame(spark, rows), BYTE_BPE, budget=budget, history=history).cache()
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for r in texts.collect():
        turns = r["text"].split("<|im_start|>")[1:]
        assert r["n_tokens"] == len(tokenizer.encode(r["text"], add_special_tokens=False).ids)
        assert r["n_tokens"] <= budget or len(turns) - r["repeated"] == 1
    want = by_conversation(rows, lambda t: (-1 if t[0] is None else t[0], t[1] or "", t[2] or ""))
    read = defaultdict(list)
    for r in chat_windows.read_conversations(texts).collect():
        read[r["conv_id"]].append(((r["part"], r["window"], r["n"]), r["role"], r["text"], r["learned"]))
    assert {c: [x[1:] for x in sorted(turns)] for c, turns in read.items()} == {
        c: [(role or "", text or "", role == "assistant") for _, role, text in turns] for c, turns in want.items()}
    return texts


def test_training_texts(spark):
    texts = check_texts(spark, made_up(), budget=300, history=80)
    assert texts.where("window > 0 AND repeated > 0").count() > 10
    digests = {r["conv_id"]: r for r in chat_windows.conversation_digests(texts).collect()}
    turns = by_conversation(made_up(), lambda t: (-1 if t[0] is None else t[0], t[1] or "", t[2] or ""))
    for conv, said in turns.items():
        learned = "".join(text or "" for _, role, text in said if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said)
        assert digests[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (digests[conv]["loss_chars"], digests[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert digests[conv]["n_turns"] == len(said)
    written = {r[0]: r[1] for r in texts.selectExpr("conv_id", "length(text) n").groupBy("conv_id").sum("n").collect()}
    assert written == {c: r["formatted_chars"] for c, r in digests.items()}


def test_later_texts_keep_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, ("assistant", "user")[i % 2], f"turn {i} " * 10) for i in range(1, 30)]
    texts = check_texts(spark, rows, budget=200, history=70).orderBy("window").collect()
    assert len(texts) > 3
    for before, after in zip(texts, texts[1:]):
        turns = after["text"].split("<|im_start|>")[1:]
        assert turns[0].startswith("system\nBe kind.") and after["repeated"] >= 2
        assert before["text"].endswith("".join("<|im_start|>" + t for t in turns[1:after["repeated"]]))


def test_long_conversations_go_on_in_another_part(spark, monkeypatch):
    monkeypatch.setattr(chat_windows, "PART", 8)
    monkeypatch.setattr(chat_windows, "REPEATABLE", 2)
    rows = [(c, i, "system" if i == 0 else ("assistant", "user")[i % 2], f"turn {i} of {c}") for c in (1, 2) for i in range(20 * c)]
    texts = check_texts(spark, rows, budget=120, history=50)
    first = texts.where("part = 2 AND window = 0 AND conv_id = 1").first()
    assert first["repeated"] == 3 and first["text"].startswith("<|im_start|>system\nturn 0 of 1<|im_end|>\n<|im_start|>user\nturn 14"[:40])


def test_no_conversations(spark):
    empty = frame(spark, [])
    assert chat_windows.conversation_digests(chat_windows.format_conversations(empty, BYTE_BPE)).count() == 0
    report, repaired = conversation_repair.repair_conversations(empty)
    assert (report.count(), repaired.count()) == (0, 0)


def plain_search(turns):
    """The cheapest edits by a search from the beginning alone, with whole strings."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        onward = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, onward))
        if at < len(turns):
            role, must_go, truncated = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if not must_go:
                if role == onward or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost + 3 * truncated, audit + "K", at + 1, role))
                heapq.heappush(heap, (cost + 3 + 3 * truncated, audit + "R", at + 1, onward))
    raise AssertionError


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s", "u", "a", "u", "a", "", "t"]), st.booleans(), st.booleans()), max_size=12))
def test_cheapest_edits(turns):
    assert conversation_repair.cheapest_edits(turns) == plain_search(turns)


def test_a_long_conversation_is_repaired_quickly():
    turns = [("ua"[i % 2], i % 97 == 0, i % 31 == 0) for i in range(3000)]
    assert conversation_repair.cheapest_edits(turns) == plain_search(turns)


def test_repair(spark):
    rows = [r for r in made_up() if r[3] is None or len(r[3]) < 5000]
    report, repaired = conversation_repair.repair_conversations(frame(spark, rows))
    found, after = {r["conv_id"]: r for r in report.collect()}, defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        after[r["conv_id"]].append((r["role"], r["text"]))
    turns = by_conversation(rows, lambda t: (t[0] is not None, t[0], t[1] or "", hashlib.sha256((t[2] or "").encode()).hexdigest()))
    assert found.keys() == turns.keys()
    for conv, said in turns.items():
        counts, seen, states = Counter(), set(), []
        for _, role, text in said:
            role, text = role or "", text or ""
            solid = text.rstrip(" \t\n\r\x0b\f")
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
            seen.add((role, text))
            counts[fault] += 1
            states.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        cost, audit = plain_search(states)
        initials = [s[0] for s in states]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = [t[0] for t in said if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        row = found[conv]
        assert tuple(row)[1:] == (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit)
        roles, kept, at = "", [], 0
        for edit in audit:
            if edit in "KRI":
                roles += states[at][0] if edit == "K" else "a" if roles.endswith("u") else "u"
                kept.append("" if edit == "I" else said[at][2] or "")
            at += edit != "I"
        assert re.fullmatch("(s?(ua)+)?", roles)
        assert [(r[:1], t) for r, t in after[conv]] == list(zip(roles, kept))
