"""Repaired conversations against a search through all edits."""

import hashlib
import heapq
import random

import pytest

from kirana.llm import conversations
from kirana.llm.conversations import audit_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, symbol string"


def _search(turns):
    """The cheapest edits, then the smallest word they spell, by trying edits in that order."""
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(ways)
        state = at, roles[-1:] if roles != "" else ""
        if state in done:
            continue
        done.add(state)
        if at == len(turns) and roles[-1:] in ("", "a"):
            return cost, edits, "\n".join(lines)

        def add(price, letter, role, text, step):
            follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
            if role[:1] and role[0] in follows:
                heapq.heappush(ways, (cost + price, edits + letter, at + step, roles + role[0], (*lines, f"{role}:{text}")))

        for role in ("user", "assistant"):
            add(2, "I", role, "", 0)
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(ways, (cost + 3, edits + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                add(int(fault == "truncated"), "K", role or "", text, 1)
                for other in ("user", "assistant"):
                    add(2 + int(fault == "truncated"), "R", other, text, 1)


def _expected(rows):
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    out = {}
    for conv, turns in by_id.items():
        turns.sort(key=lambda r: (r[1] is not None, r[1] or 0))
        seen, marked = set(), []
        for _, _, role, text, *_ in turns:
            end = (text or "").rstrip(" \t\n\x0b\f\r")
            fault = ("blank" if not end else "duplicate" if (role, text) in seen
                     else "truncated" if end[-1] not in ".!?" else None)
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = [r[1] for r in turns if r[1] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [(role or "")[:1] for role, *_ in marked]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, edits, text = _search(marked)
        faults = [sum(f == name for *_, f in marked) for name in ("blank", "duplicate", "truncated")]
        out[conv] = (gaps, *faults, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())
    return out


def _found(spark, rows):
    got = audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: tuple(r)[1:] for r in got}


def _invented(source, conv, length):
    """Made-up chat turns with every kind of fault."""
    turns = sorted(source.sample(range(length * 2), length))
    return [(conv, turn, source.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             source.choice(["Yes.", "No!", f"Why {turn}?", f"Line {turn}.", f"Line {turn}. \n", "So", "and then,", " \t", "", None]),
             1, "x") for turn in turns]


@pytest.mark.parametrize("chunk", [1024, 5])
def test_same_as_a_search_through_all_edits(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    source = random.Random(chunk)
    rows = [row for conv in range(250) for row in _invented(source, conv, source.randint(1, 14))]
    source.shuffle(rows)
    assert _found(spark, rows) == _expected(rows)


def test_odd_conversations(spark):
    # Made-up chat turns.
    rows = [(None, 1, "user", "Hi.", 1, "x"), (None, 2, "assistant", "Hello.", 1, "x"),
            (1, None, "user", "Hi.", 1, "x"), (2, 5, "user", "Hi.", 1, "x"), (2, 5, "user", "Hi.", 1, "x"),
            (2, 9, "assistant", "x" * 3_000_000 + ".", 1, "x"), (3, 1, "system", "Be kind.", 1, "x")]
    found = _found(spark, rows)
    assert found == _expected(rows)
    assert found[None][6] == "KK" and found[1][6] == "KI" and found[3][6] == "D"
    assert _found(spark, []) == {}


def test_few_cost_vectors():
    assert len(conversations.tables().vectors) < 100
