"""Chat transcripts rebuilt from event logs and rendered for training.

A log row is one event: ``conv_id``, ``seq``, ``kind``, ``turn``, ``role``,
``text``.  Events of a conversation are folded in order of ``seq``:

* ``message`` appends a complete message; ``delta`` streams more text to the
  newest message of its turn, or begins it;
* ``edit`` replaces the text of that message;
* ``regenerate`` empties it and withdraws all that followed.

Markers ``<|im_start|>`` and ``<|im_end|>`` enclose each message.  Inside texts
and roles every ``<|`` gets a backslash (``<\\|``; one more where there are
some already), so no text can end a turn, and reading back removes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
FORMATTED = "conv_id long, formatted string, loss_begin array<int>, loss_end array<int>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGEST_SCHEMA = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in DIGESTS.split(", "))]
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def fold(messages: list[list], kind: str, turn, role: str | None, text: str | None) -> None:
    """Apply one event to ``messages`` (lists of turn, role, text pieces)."""
    text = text or ""
    at = next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == turn), None) if kind != "message" else None
    if at is None:
        if kind != "regenerate":
            messages.append([turn, role or "", [text]])
    elif kind == "delta":
        messages[at][2].append(text)
    else:
        messages[at][2] = [text]
        if kind == "regenerate":
            del messages[at + 1 :]


def render(messages: list[list]) -> tuple[str, list[int], list[int]]:
    """The training text, and begin and end (in code points) of what the loss counts: the assistant's texts."""
    out, size, begins, ends = [], 0, [], []
    for _, role, pieces in messages:
        head, body = f"{BEGIN}{escape_role(role)}\n", escape("".join(pieces))
        if role == "assistant":
            begins.append(size + len(head))
            ends.append(size + len(head) + len(body))
        out += [head, body, END, "\n"]
        size += len(head) + len(body) + len(END) + 1
    return "".join(out), begins, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a rendered conversation."""
    turns = []
    for part in formatted.split(BEGIN)[1:]:
        role, _, body = part.partition("\n")
        turns.append((unescape_role(role), unescape(body[: -len(END) - 1])))
    return turns


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
            ["conv_id", "formatted", "loss_begin", "loss_end"],
        )

    done, size, current, messages, begun = [], 0, None, [], False
    for events in batches:
        for conv, kind, turn, role, text in zip(*(events.column(c).to_pylist() for c in ("conv_id", "kind", "turn", "role", "text"))):
            if begun and conv != current:
                done.append((current, *render(messages)))
                size += len(done[-1][1])
                messages = []
                if size > 1 << 22:
                    yield batch(done)
                    done, size = [], 0
            current, begun = conv, True
            fold(messages, kind, turn, role, text)
    if begun:
        done.append((current, *render(messages)))
        yield batch(done)


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and the spans of ``formatted`` that the loss counts.

    Logs are partitioned by conversation and sorted by sequence; ties fall to
    turn, role and text.  Each conversation is folded as its rows stream by, so
    a task holds one conversation at a time.  Events without conv_id form one
    conversation; null roles and texts are empty.
    """
    rows = events.select(F.col("conv_id").cast("long"), "seq", "kind", "turn", "role", "text")
    order = ["conv_id", "seq", "turn", "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_folded, FORMATTED)


def messages_as_events(turns: DataFrame) -> DataFrame:
    """Stored chat rows (``conv_id``, ``turn``, ``role``, ``text``) as a log of complete messages."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chats in batches:
        rows = []
        for chat in chats.to_pylist():
            formatted = chat["formatted"]
            turns = parse(formatted)
            loss = "".join(unescape(formatted[a:b]) for a, b in zip(chat["loss_begin"], chat["loss_end"]))
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append(
                {
                    "conv_id": chat["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                    "loss_chars": len(loss),
                    "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": len(formatted),
                }
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turns and loss text read back from rendered conversations, as counts and digests to audit them by."""
    return chats.select("conv_id", "formatted", "loss_begin", "loss_end").mapInArrow(_digested, DIGESTS)
