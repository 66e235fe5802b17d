"""Rebuild conversations from event logs and format them for training.

A log holds what a chat service wrote while messages were streamed: pieces of text,
later edits, and answers that were generated anew.  The events of each message are
brought together, sorted by their sequence number and folded into its final text.  The
messages of a conversation are then rendered as one text, with the spans to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
# A text may hold these strings itself: a backslash inside every "<|", "<\|", ... keeps them apart.
MARK, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
MESSAGE = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
LEARNED_ROLE = "assistant"
EVENT_COLUMNS = ["conv_id", "message", "seq", "kind", "role", "text", "start", "length"]
BATCH = 1000


def escape(text: str) -> str:
    return MARK.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """As :func:`escape`, on a single line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """Messages (role, text) as one text, and where the parts to learn from start and end in it."""
    parts, starts, ends, size = [], [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            starts.append(size + len(head))
            ends.append(size + len(head) + len(body))
        parts += [head, body, END, "\n"]
        size += len(head) + len(body) + len(END) + 1
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages in a rendered text."""
    return [(unescape_role(role), unescape(text)) for role, text in MESSAGE.findall(formatted)]


def fold(events: Iterable[tuple[str, str | None, str | None, int | None, int | None]]) -> tuple[str, str]:
    """Role and final text of one message from its events (kind, role, text, start, length) in order.

    ``delta`` adds text, ``edit`` replaces ``length`` characters from ``start``, and
    ``regenerate`` begins the text anew.  Other kinds only tell the role.
    """
    role, parts = "", []
    for kind, said_by, text, start, length in events:
        role = said_by or role
        if kind == "regenerate":
            parts = []
        elif kind == "delta":
            parts.append(text or "")
        elif kind == "edit":
            whole = "".join(parts)
            parts = [whole[: int(start)], text or "", whole[int(start) + int(length) :]]
    return role, "".join(parts)


def _runs(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Neighbouring rows with equal first ``keys`` columns, across batches."""
    key, rows = None, []
    for batch in batches:
        for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
            if row[:keys] != key:
                if rows:
                    yield key, rows
                key, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield key, rows


def _in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role`` and ``text`` of every message in the log.

    ``events`` has the columns ``EVENT_COLUMNS``.  An event that was logged twice (equal ``seq``)
    counts once.  Logs are dealt out by conversation and message, so an endless conversation
    is folded by many tasks.
    """

    def messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for key, found in _runs(batches, 2):
                once = {seq: event for seq, *event in found}
                yield *key, *fold(once.values())

        return _in_batches(rows(), ["conv_id", "message", "role", "text"])

    log = events.select(*EVENT_COLUMNS).repartition("conv_id", "message").sortWithinPartitions("conv_id", "message", "seq")
    return log.mapInPandas(messages, "conv_id long, message long, role string, text string")


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and the arrays ``loss_starts`` and ``loss_ends``.

    Messages come in the order of ``message``.  Null roles and texts are empty.
    """

    def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for (conv_id,), found in _runs(batches, 1):
                yield conv_id, *render((role or "", text or "") for _, role, text in found)

        return _in_batches(rows(), ["conv_id", "formatted", "loss_starts", "loss_ends"])

    ordered = messages.select("conv_id", "message", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInPandas(conversations, "conv_id long, formatted string, loss_starts array<int>, loss_ends array<int>")
