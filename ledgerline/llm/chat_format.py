"""Chat transcripts for training, rebuilt from event logs.

A chat service logs events, not messages: a message opens, its text streams in as
deltas, the user edits it, the assistant starts its answer anew.  Events are sorted
by message and sequence number and rendered as they stream by, with turn marks and a
loss mask over the assistant's text.  A long transcript becomes several numbered parts,
so neither a task nor a cell ever holds a whole conversation.

Kinds of events: ``open`` (``role``), ``delta`` (``text`` is appended), ``edit``
(``text`` replaces all) and ``regenerate`` (the text so far is dropped).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
BLOCK_BITS = 8  # blocks of 256 message numbers, each rendered by one task, in order
PART_CHARS = 1 << 22  # a part this long is closed
TURN = re.compile(re.escape(OPEN) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(CLOSE) + "\n", re.S)


def escape(text: str) -> str:
    """Keep a text from looking like a mark; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class Part:
    """A piece of a transcript: whole turns, of which the first may go on from the part before."""

    def __init__(self, continued: bool = False):
        self.continued = continued
        self.out: list[str] = []
        self.spans: list[dict] = []
        self.size = 0

    def write(self, text: str) -> None:
        self.out.append(text)
        self.size += len(text)

    def open(self, role: str) -> None:
        self.write(f"{OPEN}{escape(role).replace(chr(10), chr(92) + chr(10))}\n")
        self.start, self.last = self.size, ""

    def add(self, text: str) -> None:
        # A mark may also be put together from the end of one text and the start of the next.
        self.write("\\" * (self.last == "<" and text[0] == "|") + escape(text))
        self.last = text[-1]

    def close(self, role: str) -> None:
        if role == "assistant":
            self.spans.append({"start": self.start, "end": self.size})
        self.write(f"{CLOSE}\n")


def render(rows: Iterable[tuple], part_chars: int) -> Iterator[tuple[int | None, int, int, Part]]:
    """``(conv_id, block, number, part)`` from sorted rows.

    Rows are conversation, block of messages, message, its role, what tells events
    apart, and last the text that the event leaves in the message.
    """
    for (conv, block), in_block in groupby(rows, itemgetter(0, 1)):
        number, part = 0, Part()
        for (_, role), events in groupby(in_block, itemgetter(2, 3)):
            if part.size >= part_chars:
                yield conv, block, number, part
                number, part = number + 1, Part()
            part.open(role)
            for event, _ in groupby(events):  # exact repeats are neighbours
                text = event[-1] or ""
                for i in range(0, len(text), part_chars):
                    if part.size >= part_chars:
                        part.close(role)
                        yield conv, block, number, part
                        number, part = number + 1, Part(continued=True)
                        part.open(role)
                    part.add(text[i:i + part_chars])
            part.close(role)
        yield conv, block, number, part


def format_conversations(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Transcripts as ``formatted`` with ``loss_spans``, by ``conv_id``, ``block`` and ``part``.

    ``events`` has ``conv_id``, ``seq``, ``message`` (its number), ``kind``, ``role``
    and ``text``.  Exact repeats of an event count once, a NULL text is empty, and
    events without a conversation form one of their own.

    A conversation is one row, unless its message numbers lie in several blocks of 256
    or it has more than ``part_chars`` characters.  Its rows then follow each other in
    the order of ``block`` and ``part``.  A turn that does not fit is closed and opened
    again in the next part, which is ``continued``.  Spans count from the start of the row.
    """
    # What a message ends as is known before its text streams by: its last role, and the last
    # event that dropped the text so far.
    message = Window.partitionBy("conv_id", "message")
    event = F.struct("seq", "kind", "role", "text")
    opened = F.max(F.when(F.col("kind") == "open", F.struct("seq", "role"))).over(message)
    dropped = F.max(F.when(F.col("kind").isin("edit", "regenerate"), event)).over(message)
    stays = F.col("kind").isin("delta", "edit") & (F.col("dropped").isNull() | (
        event >= F.col("dropped")))
    rows = events.withColumn("opened", opened).withColumn("dropped", dropped).select(
        "conv_id", F.shiftright(F.coalesce("message", F.lit(0)), BLOCK_BITS).cast("long").alias(
            "block"), "message",
        F.coalesce("opened.role", F.lit("")).alias("speaker"), "seq", "kind", "role",
        F.when(stays, F.col("text")).alias("text"))

    def build(batches):
        def read():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def table(made):
            return pa.RecordBatch.from_arrays([
                pa.array([m[0] for m in made], pa.int64()), pa.array([m[1] for m in made], pa.int64()),
                pa.array([m[2] for m in made], pa.int64()),
                pa.array([m[3].continued for m in made], pa.bool_()),
                pa.array(["".join(m[3].out) for m in made], pa.string()),
                pa.array([m[3].spans for m in made], pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "block", "part", "continued", "formatted", "loss_spans"])

        made, size = [], 0
        for row in render(read(), part_chars):
            made.append(row)
            size += row[3].size
            if size >= PART_CHARS or len(made) >= 1000:
                yield table(made)
                made, size = [], 0
        yield table(made)

    return rows.repartition("conv_id", "block").sortWithinPartitions(*rows.columns).mapInArrow(
        build, "conv_id long, block long, part long, continued boolean, formatted string, "
        "loss_spans array<struct<start:long,end:long>>")


class _Conversation:
    """Running digests of one conversation, whose parts are read in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, continued: bool, text: str, spans: list[dict]) -> None:
        for turn in TURN.finditer(text):
            if not continued:
                # The line break after a text is due once its turn has ended.
                self.turns.update(f"{chr(10) * (self.n_turns > 0)}{unescape(turn[1])}\n".encode())
                self.n_turns += 1
            self.turns.update(unescape(turn[2]).encode())
            continued = False
        for span in spans:
            masked = unescape(text[span["start"]:span["end"]])
            self.loss.update(masked.encode())
            self.loss_chars += len(masked)
        self.formatted_chars += len(text)

    def row(self) -> tuple:
        self.turns.update(b"\n" * (self.n_turns > 0))
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.formatted_chars)


def digests(formatted: DataFrame) -> DataFrame:
    """Read transcripts back: counts and checksums of each conversation's turns and masked text.

    One row for each conversation, however many parts it has.  They stream by in
    order, so memory holds one part at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    def read(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, *part in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Conversation(conv_id)
                current.read(*part)
            yield table(done)
        if current:
            yield table([current.row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part")
    return ordered.select("conv_id", "continued", "formatted", "loss_spans").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
