"""Chat training windows of limited length, cut between turns.

A conversation becomes one or more windows. Prefix sums of its turns' tokens decide where a
window ends: before the first turn that exceeds the budget. Each later window repeats the system
turn and some of the turns before it, so the model sees what came before. Only an assistant's
text in its first appearance counts for the loss.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

from quarry.llm.batches import map_batches
from quarry.llm.tokens import encoder, tokenizer_folder

TURN, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates treat as control marks, this one's among them.
CONTROL = (TURN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_MARKS = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(\\*(?:{_MARKS}))")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*(?:{_MARKS}))")
_TURN = re.compile(rf"{re.escape(TURN)}(.*)\n((?s:.*?)){re.escape(END)}\n")

WINDOWS = "conv_id long, window int, text string, loss array<struct<start:int,stop:int>>, repeated int, n_tokens long"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)


def escape(text: str) -> str:
    """Put a backslash into every control string: ``</s>`` becomes ``<\\/s>``, that ``<\\\\/s>``."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn and where its text starts. A role is kept on one line."""
    head = TURN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END + "\n", len(head)


def read_turns(window: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn in a formatted window."""
    lines = {"\\n": "\n", "\\\\": "\\"}
    return [
        (re.sub(r"\\[\\n]", lambda m: lines[m[0]], unescape(role)), unescape(text)) for role, text in _TURN.findall(window)
    ]


def windows(turns: Iterable[tuple[str, str]], count, budget: int, history: int) -> Iterator[tuple[str, list, int, int]]:
    """``(text, loss spans, repeated turns, tokens)`` of each window of one conversation.

    ``count`` gives a string's tokens. ``history`` bounds the tokens of repeated turns.
    """
    system: list[tuple[str, int, int]] = []  # formatted turn, start of a target or -1, end of that
    shown: list[tuple[str, int, int]] = []
    ends = [0]  # prefix sums of the tokens of ``shown``
    repeated = kept = 0  # repeated turns in ``shown``, tokens of the system turn

    def window() -> tuple[str, list, int, int]:
        text, loss, at = [], [], 0
        for i, (turn, start, stop) in enumerate(shown):
            if i >= repeated and start >= 0:
                loss.append((at + start, at + stop))
            text.append(turn)
            at += len(turn)
        return "".join(text), loss, repeated, ends[-1]

    for role, text in turns:
        turn, start = format_turn(role, text)
        size = count(turn)
        target = (start, len(turn) - len(END) - 1) if role == "assistant" else (-1, -1)
        if len(shown) > repeated and ends[-1] + size > budget:
            yield window()
            # The longest run of latest turns within what is left, the system turn aside.
            room = min(history, budget - kept - size)
            first = max(len(system), bisect_left(ends, ends[-1] - max(0, room)))
            sizes = [b - a for a, b in zip(ends, ends[1:])]
            shown = system + shown[first:]
            ends = [0]
            for n in sizes[: len(system)] + sizes[first:]:
                ends.append(ends[-1] + n)
            repeated = len(shown)
        shown.append((turn, *target))
        ends.append(ends[-1] + size)
        if role == "system" and len(shown) == 1:
            system, kept = list(shown), size
    if len(shown) > repeated:
        yield window()


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def format_conversations(
    conversations: DataFrame, budget: int = 2048, history: int = 512, folder: str | None = None
) -> DataFrame:
    """Windows of at most ``budget`` tokens for every conversation; see ``WINDOWS``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored. Turns follow
    each other by ``turn``, nulls first, then by role and text; repeated rows are repeated turns.
    Those without a ``conv_id`` form one conversation. A null role or text is empty. A turn longer than the budget is never cut: it has a window to
    itself, after the system turn. ``loss`` lists the character spans of ``text`` to learn from.
    Rows stream through sorted partitions, so a task holds one window, not one conversation.
    """
    folder = tokenizer_folder(folder)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(folder)
        names = ["conv_id", "window", "text", "loss", "repeated", "n_tokens"]
        ready = []
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns = ((role or "", text or "") for _, role, text in rows)
            for i, (text, loss, repeated, tokens) in enumerate(
                windows(turns, lambda t: len(encode(t)) // 4, budget, history)
            ):
                spans = [{"start": a, "stop": b} for a, b in loss]
                ready.append((conv_id, i, text, spans, repeated, tokens))
                if len(ready) == 1000:
                    yield pd.DataFrame(ready, columns=names)
                    ready = []
        yield pd.DataFrame(ready, columns=names)

    ordered = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(ordered.select("conv_id", "role", "text"), build, WINDOWS, "conv_id")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read windows back and sum up each conversation; see ``DIGESTS``.

    ``turns_sha256`` covers role, newline, text and newline of every turn in its first
    appearance, ``loss_sha256`` and ``loss_chars`` the original text under the loss spans.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = []
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns, targets = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = n_windows = 0
            for _, text, loss, repeated in rows:
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in loss:
                    target = unescape(text[span["start"] : span["stop"]])
                    targets.update(target.encode())
                    loss_chars += len(target)
                chars += len(text)
                n_windows += 1
            ready.append((conv_id, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), chars, n_windows))
        yield pd.DataFrame(ready, columns=[c.split()[0] for c in DIGESTS.split(", ")])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return map_batches(ordered.select("conv_id", "text", "loss", "repeated"), read, DIGESTS, "conv_id")
