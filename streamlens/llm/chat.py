"""Conversations as training text, with the place of every turn.

A template is any function from turns, a list of (role, text), to a string. It
is treated as a black box: after each turn the conversation so far is rendered,
and what differs from the rendering before is the turn's span. Two more
renderings, with different single characters as its text, show where the text
lies within. If text of an earlier turn differs too, the template rewrites
history, and the turn is marked.

Whole renderings make the work quadratic in a conversation's turns. A template
may therefore state in an attribute ``context`` how many earlier turns it looks
at: what a turn adds and replaces is then the same after those turns alone, and
only they are rendered again. Any other template gets the whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows

Turns = list[tuple[str, str]]

_CONTROL = re.compile(r"([<\[]/?\\*)(s>|INST\])")
_ESCAPED = re.compile(r"([<\[]/?\\*)\\(s>|INST\])")
_TURN = re.compile(r"<s>(.*?)\[INST\] (.*?) \[/INST\]</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text without control strings: each gets a backslash before its name,
    one more than it has."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def marked_turns(turns: Turns) -> str:
    """The template ``<s>role[INST] text [/INST]</s>``, a line break after each."""
    return "".join(f"<s>{escape(role)}[INST] {escape(text)} [/INST]</s>\n" for role, text in turns)


marked_turns.context = 0


def read_marked_turns(output: str) -> Turns:
    """The turns that :func:`marked_turns` has written."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(output)]


def common_start(a: str, b: str) -> int:
    """Length of the longest common start of two strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Span:
    """What a turn adds to the output: ``piece`` replaces all from ``start`` on.
    Its text is at ``text_start`` to ``text_end`` of the new output."""
    start: int
    piece: str
    text_start: int
    text_end: int
    rewrites: bool


class Renderer:
    """Renders a conversation turn by turn."""

    def __init__(self, render: Callable[[Turns], str]):
        self.render, self.turns, self.output = render, [], render([])
        self.before = 0    # characters of the output that lie before self.output
        self.text_end = 0  # end of the last turn's text in self.output
        self.context = getattr(render, "context", None)
        self.started = False

    def add(self, role: str, text: str) -> Span:
        earlier, old, old_end = self.turns, self.output, self.text_end
        self.turns = [*earlier, (role, text)]
        self.output = new = self.render(self.turns)
        zero, one = (self.render([*earlier, (role, c)]) for c in "01")
        text_start = common_start(zero, one)
        after = len(zero) - text_start - 1
        self.text_end = max(len(new) - after, text_start)
        kept = min(len(old) if new.startswith(old) else common_start(old, new), text_start)
        start = kept if self.started else 0
        self.started = True
        span = Span(self.before + start, new[start:], self.before + text_start, self.before + self.text_end, kept < old_end)
        if self.context is not None:
            self._forget()
        return span

    def _forget(self) -> None:
        """Keep only the turns that the template looks at."""
        recent = self.turns[max(len(self.turns) - self.context, 0):]
        output = self.render(recent)
        gone = len(self.output) - len(output)
        self.turns, self.output = recent, output
        self.before, self.text_end = self.before + gone, self.text_end - gone


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("start", pa.int64()),
                        ("piece", pa.string()), ("text_start", pa.int64()), ("text_end", pa.int64()),
                        ("trained", pa.bool_()), ("rewrites", pa.bool_())])


def format_conversations(conversations: DataFrame, render: Callable[[Turns], str] = marked_turns,
                         trained: Collection[str] = ("assistant",)) -> DataFrame:
    """One row per turn: conv_id, position (from 0), role, the :class:`Span`
    columns, and whether its text is ``trained`` on (the loss mask).

    A conversation's output is its pieces, each put at its ``start`` in place
    of what was there. Turns are in the order of ``turn``; equal ones by role
    and text, nulls first. Null roles and texts are empty, and rows without a
    conv_id form one conversation. Repeated rows are turns of their own. A
    conversation's rows lie together and in order in one partition, and a task
    holds only the turns that the template looks at.
    """
    def work(batches):
        def turns():
            for conv_id, group in groupby(rows(batches, "conv_id", "role", "text"), key=lambda row: row[0]):
                renderer = Renderer(render)
                for position, (_, role, text) in enumerate(group):
                    span = renderer.add(role or "", text or "")
                    yield (conv_id, position, role or "", span.start, span.piece, span.text_start, span.text_end,
                           role in trained, span.rewrites)

        yield from batched(turns(), _FORMATTED, 1000)

    ordered = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        work, "conv_id long, position long, role string, start long, piece string, text_start long, text_end long, "
              "trained boolean, rewrites boolean")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from the output of :func:`marked_turns`:
    its turns, the SHA-256 of role and text of each with a line break after
    both, characters and SHA-256 of all trained text, and the output's length.
    Needs the rows as :func:`format_conversations` leaves them."""
    def work(batches):
        def found():
            columns = rows(batches, "conv_id", "start", "piece", "text_start", "text_end", "trained")
            for conv_id, group in groupby(columns, key=lambda row: row[0]):
                every, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = loss = length = 0
                for _, start, piece, text_start, text_end, trained in group:
                    for role, text in read_marked_turns(piece):
                        every.update(f"{role}\n{text}\n".encode())
                        n_turns += 1
                    if trained:
                        text = unescape(piece[text_start - start:text_end - start])
                        learned.update(text.encode())
                        loss += len(text)
                    length = start + len(piece)
                yield conv_id, n_turns, every.hexdigest(), loss, learned.hexdigest(), length

        yield from batched(found(), _DIGESTS)

    return formatted.mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
