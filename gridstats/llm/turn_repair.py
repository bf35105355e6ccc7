"""Repair of conversations whose turns were lost, repeated, emptied or cut short.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn.  Every conversation is brought to that form with the cheapest edits:

    K  keep a turn                             0, and 1 more if it is truncated
    R  give a turn the role user or assistant  2, and 1 more if it is truncated
    D  delete a turn                           3; blank and duplicate turns must go
    I  insert an empty user or assistant turn  2

Of equally cheap ways, the one whose letters come first in ASCII order is taken.  Both
aims are one whole number: its high digits are the cost, and its low octal digits are
the letters from the first place on, with zeros after the last.  The smallest number
along the graph of (turn, role before it) is then the answer, and spells out its edits.
The digits cover a block of turns; of what follows a block, one digit tells the rank,
so that the work grows with the number of turns however long a conversation is.

Turns are taken in order of `turn`, nulls first, then of role and text.  A null role or
text counts as one space.  A turn without characters other than white space is blank; one
whose role and text came before is a duplicate; one that doesn't end in a full stop,
exclamation or question mark is truncated; the first of these counts.  Rows without a
`conv_id` belong to no conversation and are left out.  Other columns are not read, so their
names don't matter.  A table without rows gives none.  Python holds a few bytes a turn,
and never a text longer than one row's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Roles that may follow each role, by initial; "" stands for the start.
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
MAY_END = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# Octal digits of the edits, in ASCII order; 0 follows the last edit.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = " DIKR"
BLOCK = 128
UNREACHABLE = 1 << 60


def fault(text: Column, seen: Column) -> Column:
    """blank, duplicate or truncated, whichever comes first, or null; `seen`: role and text came before."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, position (from 0), fault, initial, and those of the turn before: turn_before, initial_before."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (rows.withColumn("initial", F.left("role", F.lit(1)))
            .withColumn("fault", fault(F.col("text"), F.row_number().over(alike) > 1))
            .withColumn("position", F.row_number().over(order) - 1)
            .withColumn("turn_before", F.lag("turn").over(order))
            .withColumn("initial_before", F.lag("initial").over(order)))


def turn_code() -> Column:
    """All that the choice of edits depends on: a role's initial, in capitals if truncated; x if the turn must go."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))


class Scale:
    """Whole numbers of a cost and up to `places` octal digits."""

    def __init__(self, places: int):
        self.places, self.bits = places, 3 * places

    def first(self, cost: int, digit: int) -> int:
        return cost << self.bits | digit << self.bits - 3

    def before(self, digit: int, cost: int, rest: int) -> int:
        """An edit put before those of `rest`, whose digits move one place down."""
        own = rest >> self.bits
        return self.first(own + cost, digit) | (rest ^ own << self.bits) >> 3

    def digits(self, value: int) -> str:
        return format(value & (1 << self.bits) - 1, f"0{self.places}o")


def _with_inserts(best: dict[str, int], scale: Scale) -> dict[str, int]:
    """Up to two turns put in before what follows; more never pay."""
    for _ in range(2):
        best = {role: min(value, *(scale.before(INSERT, 2, best[new]) for new in AFTER[role] if new in ROLES))
                for role, value in best.items()}
    return best


def _with_turn(code: str, best: dict[str, int], scale: Scale) -> dict[str, int]:
    """The smallest number from each role before a turn, given those from each role after it."""
    own, truncated = code.lower(), code.isupper()
    found = {}
    for role, allowed in AFTER.items():
        ways = [scale.before(DELETE, 3, best[role])]
        if code != "x":
            ways += [scale.before(KEEP, truncated, best[own])] if own in allowed else []
            ways += [scale.before(REROLE, 2 + truncated, best[new]) for new in allowed if new in ROLES]
        found[role] = min(ways)
    return _with_inserts(found, scale)


def cheapest_edits(codes: str, block: int = BLOCK) -> str:
    """The letters of the cheapest edits of a conversation, given by the codes of its turns."""
    scale = Scale(3 * block + 3)
    best = _with_inserts({role: scale.first(0 if role in MAY_END else UNREACHABLE, 0) for role in AFTER}, scale)
    blocks, ranked = [], None
    for start in range((len(codes) - 1) // block * block, -1, -block):
        part = codes[start : start + block]
        for code in reversed(part):
            best = _with_turn(code, best, scale)
        blocks.append((len(part), {role: scale.digits(value) for role, value in best.items()}, ranked))
        ranked = sorted(best, key=lambda role: scale.digits(best[role]))
        best = {role: scale.first(best[role] >> scale.bits, rank) for rank, role in enumerate(ranked, 1)}
    edits, role = [], ""
    for turns, digits, ranked in reversed(blocks):
        letters = iter(digits[role])
        while turns:
            digit = int(next(letters))
            turns -= digit != INSERT
            edits.append(LETTERS[digit])
        if ranked:
            role = ranked[int(next(letters)) - 1]
        else:
            edits += [LETTERS[INSERT]] * sum(digit != "0" for digit in letters)
    return "".join(edits)


_usual_edits = lru_cache(1 << 14)(cheapest_edits)


def spelled_out(codes: str) -> Iterator[tuple[int | None, str, str | None, int]]:
    """Each edit's position of its turn (none if inserted), letter, new role (none if unchanged) and cost."""
    at, role = 0, ""
    for letter in _usual_edits(codes) if len(codes) <= BLOCK else cheapest_edits(codes):
        position, truncated = (None, 0) if letter == "I" else (at, int(codes[at].isupper()))
        if letter == "K":
            role = codes[at].lower()
        elif letter != "D":
            role = "a" if role == "u" else "u"
        at += letter != "I"
        cost = {"K": truncated, "R": 2 + truncated, "D": 3, "I": 2}[letter]
        yield position, letter, ROLES[role] if letter in "RI" else None, cost


def _conversations(parts: Iterable[pd.DataFrame], column: str) -> Iterator[tuple]:
    """Each conversation's id and its values of a column, from rows that lie in order."""
    rows = chain.from_iterable(zip(part["conv_id"].tolist(), part[column].tolist()) for part in parts)
    for conv_id, own in groupby(rows, itemgetter(0)):
        yield conv_id, map(itemgetter(1), own)


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 1 << 15) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


def repair_turns(ordered: DataFrame) -> DataFrame:
    """conv_id, step (from 0), edit, cost, role and text: the edits of every conversation and the turns they leave.

    Takes the result of `ordered_turns`.  A deleted turn is listed with its own role and text; the
    repaired conversation is the rows whose edit isn't D, in order of `step`.
    """
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "step", "position", "edit", "new_role", "cost"]

    def choose(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(((conv_id, step, *edit) for conv_id, codes in _conversations(parts, "code")
                        for step, edit in enumerate(spelled_out("".join(codes)))), columns)

    codes = ordered.select("conv_id", "position", turn_code().alias("code"))
    edits = codes.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "code").mapInPandas(
        choose, f"conv_id {id_type}, step bigint, position int, edit string, new_role string, cost bigint")
    return edits.join(ordered.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def fault_counts(ordered: DataFrame) -> DataFrame:
    """Per conversation: numbers missing between its turns, faulty turns by kind, and neighbours whose roles don't alternate."""
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    pair = F.concat("initial_before", "initial")
    return ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: the cost and letters of its edits, and the SHA-256 of its repaired `role:text` lines.

    Texts pass by one at a time, so that memory doesn't grow with a conversation.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(conv_id, steps: Iterator[tuple]) -> tuple:
        cost, letters, sha, between = 0, [], hashlib.sha256(), b""
        for edit, own_cost, line in steps:
            cost += own_cost
            letters.append(edit)
            if edit != "D":
                sha.update(between + line.encode())
                between = b"\n"
        return conv_id, cost, "".join(letters), sha.hexdigest()

    def digests(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = (part.assign(step=list(zip(part["edit"], part["cost"], part["line"]))) for part in parts)
        return _frames((digest(*own) for own in _conversations(steps, "step")), ["conv_id", "cost", "audit", "repaired_sha256"])

    lines = repaired.select("conv_id", "step", "edit", "cost", F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text")).alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInPandas(
        digests, f"conv_id {id_type}, cost bigint, audit string, repaired_sha256 string")
