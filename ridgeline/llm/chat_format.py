"""Training windows from chat conversations.

Each conversation becomes one or more formatted windows of at most ``budget``
tokens.  Running sums of turn tokens choose where a window ends, always
between turns; a leading system turn opens every window, and up to
``history`` tokens of the turns just before a window are repeated so it does
not start without context.  Only assistant texts that appear for the first
time carry loss.

The template writes a turn as ``<|turn|>role<|text|>text<|end|>``.  Control
strings that occur inside a role or text get one more backslash after their
first character, which `unescape` takes off again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

WINDOW_SCHEMA = ("conv_id long, window long, text string, fresh_from long, "
                 "loss array<struct<start: long, end: long>>, tokens long")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted string."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


class _Window:
    """The turns of the window being filled, with what it repeats from earlier ones."""

    def __init__(self, conversation: int | None, number: int, system: list, history: list):
        self.key = conversation, number
        self.repeated = system + history
        self.turns: list[tuple[str, str, int]] = []
        self.tokens = sum(t for _, _, t in self.repeated)

    def row(self) -> dict:
        text, loss, fresh_from = [], [], 0
        at = 0
        for i, (role, body, _) in enumerate(self.repeated + self.turns):
            if i == len(self.repeated):
                fresh_from = at
            head = f"<|turn|>{escape(role)}<|text|>"
            body_text = escape(body)
            if i >= len(self.repeated) and role == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(body_text)})
            text.append(f"{head}{body_text}<|end|>")
            at += len(text[-1])
        return {"conv_id": self.key[0], "window": self.key[1], "text": "".join(text), "fresh_from": fresh_from,
                "loss": loss, "tokens": self.tokens}


def _windows(budget: int, history: int):
    """Task over turns sorted by conversation; it holds one window at a time."""
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("fresh_from", pa.int64()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, system, rows, chars = None, [], [], 0
        for batch in batches:
            for conversation, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "tokens"))):
                turn = (role, text, tokens)
                if window is None or window.key[0] != conversation:
                    if window is not None:
                        rows.append(window.row())
                    system = [turn] if role == "system" else []
                    window = _Window(conversation, 0, [], [])
                elif window.turns and window.tokens + tokens > budget:
                    rows.append(window.row())
                    kept = system if tokens + sum(t for _, _, t in system) <= budget else []
                    before, room = [], min(history, budget - tokens - sum(t for _, _, t in kept))
                    for old in reversed(window.turns):
                        if old in system or old[2] > room:
                            break
                        before.insert(0, old)
                        room -= old[2]
                    window = _Window(conversation, window.key[1] + 1, kept, before)
                window.turns.append(turn)
                window.tokens += tokens
                if rows and (chars := chars + len(rows[-1]["text"])) > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, chars = [], 0
        if window is not None:
            rows.append(window.row())
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Formatted windows of ``turns(conv_id, turn, role, text)``, in order within each conversation.

    Tokens are counted as words and single marks.  A turn longer than the
    budget stays whole in a window of its own; no other window exceeds the
    budget.  The system turn is left out beside a turn that leaves no room for
    it.  NULL roles and texts are
    empty; turns with the same number are ordered by role and text, repeated
    rows are kept, and turns without a conversation id form one conversation
    without an id.  ``text[fresh_from:]`` holds the turns that are new in a
    window and ``loss`` the character spans to learn from.
    """
    clean = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = clean.withColumn("tokens", F.regexp_count("text", F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]")).cast("long"))
    return (counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_windows(budget, history), WINDOW_SCHEMA))


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read windows back and digest each conversation's turns and learned texts.

    Expects the order that `format_windows` returns.  Digests grow turn by
    turn, so a conversation of any length needs one window of memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        state: dict | None = None

        def finish(s: dict) -> dict:
            return s | {"turns_sha256": s["turns_sha256"].hexdigest(), "loss_sha256": s["loss_sha256"].hexdigest()}

        for batch in batches:
            for w in batch.to_pylist():
                if state is None or state["conv_id"] != w["conv_id"]:
                    if state is not None:
                        rows.append(finish(state))
                    state = {"conv_id": w["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                             "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "n_windows": 0}
                for role, text in read_turns(w["text"][w["fresh_from"]:]):
                    state["n_turns"] += 1
                    state["turns_sha256"].update(f"{role}\n{text}\n".encode())
                for span in w["loss"]:
                    learned = unescape(w["text"][span["start"]:span["end"]])
                    state["loss_chars"] += len(learned)
                    state["loss_sha256"].update(learned.encode())
                state["formatted_chars"] += len(w["text"])
                state["n_windows"] += 1
            if len(rows) > 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if state is not None:
            rows.append(finish(state))
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("n_windows", pa.int64())])
    return windows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long, n_windows long")
