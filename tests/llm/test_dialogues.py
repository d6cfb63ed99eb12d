"""Repaired dialogues. All dialogues are made up and most are deliberately broken."""

import heapq
import random
import re

import pytest

from parcelmart.llm import dialogues


def cheapest(said):
    """Cost and edits of the best repair, by search over all ways in order of cost and name."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, k, roles = heapq.heappop(queue)
        if k == len(said) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (k, roles[-2:], len(roles) > 1)
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        ways = [(2, "I", k, r) for r in "ua"]
        if k < len(said):
            initial, fault = said[k]
            more = int(fault == "t")
            ways.append((3, "D", k + 1, ""))
            if fault not in "bd":
                ways += [(more, "K", k + 1, initial), *[(2 + more, "R", k + 1, r) for r in "ua"]]
        for price, edit, to, role in ways:
            heapq.heappush(queue, (cost + price, edits + edit, to, roles + role))


def test_edits_are_the_cheapest_and_least():
    r = random.Random(5)
    for _ in range(1500):
        said = [(r.choice("uauas?"), r.choice("----tbd")) for _ in range(r.randint(1, 9))]
        initials, faults = map("".join, zip(*said))
        steps = dialogues._written(initials, faults, [1] * len(said), dialogues.END, 0, None, True)
        edits = "".join(step[0] for message in steps for step in message)
        cost = sum(dialogues.COST[e] for e in edits) + sum(s[3] == "t" and s[0] != "D" for m in steps for s in m)
        assert (cost, edits) == cheapest(said)


SCHEMA = "conv_id long, turn long, role string, text string, chunk string, place string"


@pytest.mark.parametrize("bits", [0, 1, 10])
def test_dialogues_cut_into_chunks_are_repaired_as_a_whole(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogues, "CHUNK_BITS", bits)
    said = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "You there?"), (1, 3, "assistant", "Yes"),
            (1, 3, "assistant", "Yes"), (1, 4, "assistant", " "), (1, 5, "user", "Hi."), (None, 1, None, "Who?"), (2, None, "assistant", None)]
    table = spark.createDataFrame([(*x, "clash", "clash") for x in said], SCHEMA).repartition(3)
    rows = dialogues.repair(table).orderBy("conv_id", "place", "step").collect()
    of = lambda conv: [(r.edit, r.role, r.text, r.fault, r.times) for r in rows if r.conv_id == conv]
    assert of(1) == [
        ("K", "system", "Be kind.", "-", 1), ("K", "user", "Hi.", "-", 1), ("I", "assistant", "", None, 1), ("K", "user", "You there?", "-", 1),
        ("K", "assistant", "Yes", "t", 1), ("D", "assistant", "Yes", "d", 1), ("D", "assistant", " ", "b", 1), ("D", "user", "Hi.", "d", 1)]
    assert of(2) == [("D", "assistant", "", "b", 1)]
    assert "".join(r.edit for r in rows if r.conv_id is None) == "D"


def test_one_message_repeated_very_often(spark):
    said = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Yo.")], "conv_id long, turn long, role string, text string")
    many = spark.range(5000).crossJoin(said).drop("id")
    rows = dialogues.repair(many).orderBy("place", "step").collect()
    assert [(r.edit, r.times) for r in rows] == [("K", 1), ("D", 4999)] * 2
    assert dialogues.repair(said.limit(0)).count() == 0


def test_missing_turn_numbers_are_counted(spark):
    said = spark.createDataFrame([(1, 2), (1, 5), (1, 5), (1, None), (2, None), (None, 7)], "conv_id long, turn long")
    assert {(r.conv_id, r.gaps) for r in dialogues.missing_turns(said).collect()} == {(1, 2), (2, 0), (None, 0)}
