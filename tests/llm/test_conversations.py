"""Repair of conversations against a search over all edits. The chat turns are made up for the tests."""

import heapq
import random

from encore.llm import conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}


def cheapest(rows):
    """Cost and first audit by a best-first search over (turn, last role)."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 2, audit + "I", i, follows[last]))
        if i < len(rows):
            role, fault = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if fault not in "bd":
                cut = int(fault == "t")
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, follows[last]))
                if role == follows[last] or (role == "s" and last == ""):
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role))
    raise AssertionError


def test_cheapest_edits_equal_a_search_over_all_edits():
    draw = random.Random(4)
    cases = [[(draw.choice("suuaaa-"), draw.choice("....btd")) for _ in range(draw.randrange(12))] for _ in range(400)]
    cases += [[("s", "."), ("u", "."), ("a", ".")] + [("u", "."), ("a", "t")] * 300]
    roles, faults = ("".join(r[k] for c in cases for r in c).encode() for k in (0, 1))
    costs, audits = conversations.cheapest_edits(roles, faults, [len(c) for c in cases])
    assert list(zip(costs.tolist(), audits)) == [cheapest(c) for c in cases]


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello.", 0), (1, 2, "assistant", "Hi!", 0),
        # a question asked twice, an answer that is missing, one that breaks off
        (2, 1, "user", "Why?", 0), (2, 1, "user", "Why?", 0), (2, 4, "user", "Tell me.", 0), (2, 5, "assistant", "Because", 0),
        (3, None, None, None, 0), (None, 3, "tool", "42.", 0), (None, 3, "assistant", " \n", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    found = conversations.audits(turns).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {
        1: (3, 0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 2, 0, 1, 1, 2, 6, "KDIKK"),
        3: (1, 0, 1, 0, 0, 0, 3, "D"),
        None: (2, 0, 1, 0, 0, 1, 6, "DD"),
    }
    repaired = [tuple(r) for r in conversations.repair(turns, conversations.audits(turns)).collect()]
    assert [r for r in repaired if r[0] == 1] == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hello.", "K"), (1, 2, "assistant", "Hi!", "K")]
    assert [r[1:] for r in repaired if r[0] == 2] == [
        (1, "user", "Why?", "K"), (None, "assistant", "", "I"), (4, "user", "Tell me.", "K"), (5, "assistant", "Because", "K"),
    ]
    assert len(repaired) == 7


def test_a_conversation_over_many_partitions(spark):
    turns = spark.range(5_000).selectExpr("7 conv_id", "id div 2 * 2 turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text")
    rows = conversations.audits(turns.repartition(9)).collect()
    # both turns of a number are sorted by role, so the assistant's comes first
    assert [(r["turns"], r["gaps"], r["illegal"]) for r in rows] == [(5_000, 2_499, 0)]
    assert rows[0]["cost"] == cheapest([("a", "."), ("u", ".")] * 2_500)[0]


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = conversations.audits(none)
    assert found.count() == 0 and conversations.repair(none, found).count() == 0
