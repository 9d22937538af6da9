"""Chat formatting from an event log: streamed, edited and regenerated messages become training text.

A log row is (conv_id, seq, message, kind, role, text). In the order of ``seq`` the kinds mean:

- ``start``: a message of ``role`` begins, with ``text`` so far;
- ``delta``: ``text`` is appended;
- ``edit``: ``text`` replaces what the message says;
- ``regenerate``: what the message says is dropped, and later deltas write it anew.

Messages stand in the order of their first event. The log is partitioned by conversation and
sorted, so one pass folds it and holds one conversation at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates: none may stand in a text as it is.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

# A control string is broken by a backslash after its first character; one that already has
# backslashes there gets one more, so that unescaping finds every text again.
_ANY = "|".join(f"(?<={re.escape(c[0])}){{}}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)
_TO_ESCAPE = re.compile(_ANY.format(*[r"\\*"] * len(CONTROL_STRINGS)))
_TO_UNESCAPE = re.compile(_ANY.format(*[r"\\+"] * len(CONTROL_STRINGS)))
_TURN = re.compile(rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return _TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _TO_UNESCAPE.sub(lambda m: m[0][1:], text)


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans (start, past) of the texts of role ``learn``."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        # A role is one line; a line break in one is written as backslash n.
        head = f"{TURN_START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
        body = escape(text)
        if role == learn:
            spans.append({"start": size + len(head), "past": size + len(head) + len(body)})
        parts += [head, body, f"{TURN_END}\n"]
        size += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    line = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda m: line[m[0]], unescape(role)), unescape(text)) for role, text in _TURN.findall(formatted)]


def _fold(messages: dict, message: object, kind: str, role: str | None, text: str) -> None:
    entry = messages.setdefault(message, [role or "", []])
    if kind == "start" and role is not None:
        entry[0] = role
    if kind in ("edit", "regenerate"):
        entry[1].clear()
    if kind != "regenerate":
        entry[1].append(text)


def format_conversations(log: DataFrame) -> DataFrame:
    """(conv_id, formatted, learned) for every conversation of an event log.

    ``learned`` has the spans of assistant texts. Null roles and texts count as empty, a message
    may lack its ``start``, and events with equal ``seq`` follow in the order of message, kind
    and text. Other columns are ignored; an empty log gives no rows.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, messages = None, {}

        def done() -> pd.DataFrame:
            formatted, spans = render([(role, "".join(texts)) for role, texts in messages.values()])
            return pd.DataFrame({"conv_id": [current], "formatted": [formatted], "learned": [spans]})

        for batch in batches:
            for conv, message, kind, role, text in zip(*(batch[c].tolist() for c in ("conv_id", "message", "kind", "role", "text")), strict=True):
                if conv != current:
                    if messages:
                        yield done()
                    current, messages = conv, {}
                _fold(messages, message, kind, role, text or "")
        if messages:
            yield done()

    columns = ["conv_id", "seq", "message", "kind", "role", "text"]
    events = log.where(F.col("conv_id").isNotNull()).select(*columns)
    ordered = events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
    kind = events.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(fold, f"conv_id {kind}, formatted string, learned array<struct<start: bigint, past: bigint>>")
