"""Repair of conversations against a search through all ways of editing, on made-up turns."""

import hashlib
import itertools
import random
import re
from functools import cache

import pytest

from gridstats.llm import queries, turn_repair

TURNS = "conv_id long, turn long, role string, text string, position string, fault int, step int"
NONE = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {
    "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}


def best_edits(turns):
    """(cost, letters, repaired lines) of turns given as (role, text, fault), trying everything."""
    @cache
    def best(i, roles, inserts):
        ways = [(0, "", ())] if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []
        short = roles[:-2] if len(roles) > 4 else roles    # another pair changes nothing in what may follow
        fits = lambda new: re.fullmatch("s?(ua)*u?", short + new)
        for new in ("user", "assistant"):
            if inserts < 3 and fits(new[0]):
                ways += [(c + 2, "I" + a, (f"{new}:", *t)) for c, a, t in best(i, short + new[0], inserts + 1)]
        if i < len(turns):
            role, text, fault = turns[i]
            ways += [(c + 3, "D" + a, t) for c, a, t in best(i + 1, short, 0)]
            if fault not in ("blank", "duplicate"):
                for letter, new, cost in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if new[:1] and fits(new[0]):
                        ways += [(c + cost + (fault == "truncated"), letter + a, (f"{new}:{text}", *t))
                                 for c, a, t in best(i + 1, short + new[0], 0)]
        return [min(ways)] if ways else []
    return best(0, "", 0)[0]


def examined(rows):
    """The expected result for the rows (turn, role, text) of one conversation."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    turns, seen = [], set()
    for _, role, text in rows:
        shown = re.sub("[\x20\x09-\x0d]+", "", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    cost, audit, lines = best_edits(tuple(turns))
    faults = [fault for *_, fault in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


@pytest.fixture(scope="module")
def made_up():
    """Made-up turns with null, empty and unknown roles and texts, repeated rows and numbers, and gaps."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "Yes.", "Yes. \n", "No!", "Why?", "cut sh", "…", "a\nb.", ".\x0b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    return {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
            for i in range(300)}


def test_equals_search_through_all_edits(spark, made_up):
    rows = [(i, *row, "x", 1, 2) for i, own in made_up.items() for row in own] + [(None, 1, "user", "Hi.", "x", 1, 2)]
    ids = spark.createDataFrame([(i,) for i in [*made_up, 1000]], "conv_id long")
    found = queries.repaired_conversations(spark.createDataFrame(rows, TURNS), ids).collect()
    expected = {i: examined(own) for i, own in made_up.items()} | {1000: NONE}
    assert {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in found} == expected


def test_blocks_give_the_edits_of_the_whole():
    rng = random.Random(4)
    for _ in range(300):
        codes = "".join(rng.choices("suaoSUAOx", k=rng.randint(1, 30)))
        whole = turn_repair.cheapest_edits(codes, 64)
        assert all(turn_repair.cheapest_edits(codes, block) == whole for block in (1, 2, 5))


def test_repaired_turns_of_a_long_conversation(spark):
    """20,000 made-up turns by the user alone, one of them very long: each gets an answer or becomes one."""
    turns = spark.range(20_000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role",
                                           "if(id = 5, repeat('long ', 1000000), '') || id || '.' AS text")
    repaired = turn_repair.repair_turns(turn_repair.ordered_turns(turns)).where("edit <> 'D'")
    roles = [r.role for r in repaired.orderBy("step").select("role").collect()]
    assert roles == ["user", "assistant"] * 10_000
    assert repaired.selectExpr("max(length(text))").first()[0] > 5_000_000


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert queries.repaired_conversations(none, none).collect() == []
    assert turn_repair.repair_turns(turn_repair.ordered_turns(none)).collect() == []
