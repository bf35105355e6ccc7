"""Chat formatting with any template, and the loss mask found by rendering it.

A template is a black box: a function from turns to text.  Each conversation
is rendered turn by turn; comparing a rendering with the previous one locates
the new turn.  A template that changes what it wrote before (one that drops
earlier reasoning, say) is detected, and its conversation is marked instead of
getting wrong spans.

`chatml` marks turns with control strings and escapes such strings inside
texts so that `unescape` restores them.  A null text or role is empty.  Rows of
a conversation are taken by turn, equal turns by role and text.  A conversation
is one training document and is held by one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
# Renders turns; with True, also the start of an assistant turn that is still to be written.
Template = Callable[[list[Turn], bool], str]

START, END = "<|im_start|>", "<|im_end|>"
_ESCAPED = re.compile(r"\\([\\|n])")


def escape(text: str) -> str:
    r"""Text without `<|`: a backslash goes before each backslash and between < and |."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


@lru_cache(maxsize=2048)
def _turn(turn: Turn) -> str:
    role, text = turn
    return f"{START}{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}{END}\n"


def chatml(turns: list[Turn], reply: bool = False) -> str:
    return "".join(map(_turn, turns)) + (f"{START}assistant\n" if reply else "")


def read_chatml(formatted: str) -> list[Turn]:
    """The turns of a text that `chatml` wrote."""
    out = []
    for part in formatted.split(START)[1:]:
        role, _, rest = part.partition("\n")
        out.append((unescape(role), unescape(rest[: rest.rindex(END)])))
    return out


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None, list[tuple[int, int]]]:
    """The rendered conversation, each turn's span in it, and the spans of the assistant's texts.

    The spans are None and empty if the template rewrites earlier turns.  An assistant's text begins
    where the template's start of a reply ends; it is as long as what the turn loses when it is empty.
    """
    before, spans, replies = template([], False), [], []
    for i, (role, text) in enumerate(turns):
        so_far = turns[: i + 1]
        after = template(so_far, False)
        if not after.startswith(before):
            return template(turns, False), None, []
        if role == "assistant":
            opened = template(turns[:i], True)
            length = len(after) - len(template([*turns[:i], (role, "")], False))
            if not after.startswith(opened):
                return template(turns, False), None, []
            replies.append((len(opened), len(opened) + length))
        spans.append((len(before), len(after)))
        before = after
    return before, spans, replies


FORMATTED = ("text string, turn_starts array<int>, turn_ends array<int>, loss_starts array<int>, loss_ends array<int>, "
             "rewrites_history boolean")


def format_conversations(rows: DataFrame, template: Template = chatml) -> DataFrame:
    """One row per conv_id: the formatted text, the spans of its turns and of the loss, in code points."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def render(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for turns in frame["turns"]:
                text, spans, loss = locate_turns([(t["role"], t["text"]) for t in turns], template)
                starts, ends = zip(*spans) if spans else ((), ())
                loss_starts, loss_ends = zip(*loss) if loss else ((), ())
                out.append((text, list(starts), list(ends), list(loss_starts), list(loss_ends), spans is None))
            yield pd.DataFrame(out, columns=["text", "turn_starts", "turn_ends", "loss_starts", "loss_ends",
                                             "rewrites_history"]).assign(conv_id=frame["conv_id"].to_numpy())

    return grouped.mapInPandas(render, f"{FORMATTED}, conv_id {id_type}")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from their text and loss spans: counts and SHA-256 digests."""
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                turns = read_chatml(row.text)
                loss = "".join(unescape(row.text[a:b]) for a, b in zip(row.loss_starts, row.loss_ends))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((row.conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(row.text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInPandas(
        read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
