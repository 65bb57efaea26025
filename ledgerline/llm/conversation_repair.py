"""Repair conversations whose messages are missing, repeated, cut off or out of turn.

Each message gets its first fault: ``blank`` (only white space), ``duplicate`` (an
earlier message of the conversation has the same role and text) or ``truncated``
(doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate messages are deleted;
for the rest, ``role_repair`` finds the cheapest edits that make the roles well formed.

The parser sees one byte for each message, never a text.  Its edits are joined to
the texts by conversation and place, which spreads a long conversation over all
tasks.  Messages are numbered and digests are taken in one task for each
conversation, as a digest runs from its first message to its last; rows stream
through sorts that spill, so that memory doesn't grow with them, but for the
audit with its one character for each edit.

Defined results for odd input: a NULL role or text counts as one space.  A role is
known by its initial, ``s``, ``u`` or ``a``; others fit nowhere.  Messages without a
place in the order come first, and ties go by role, then text.  Repeated rows are
duplicates.  Rows without a conversation id form one conversation.  Columns not
named are ignored, and no messages give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.role_repair import DELETE, INSERT, REROLE, TRUNCATED, cheapest_repair, edits_by_message
from ledgerline.llm.tables import saved

SPACE = r"\x20\x09-\x0D"
EDIT_ROWS = 10_000  # rows of one batch of edits


def marked_messages(df: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text") -> DataFrame:
    """The messages with their ``place`` from 1, ``fault``, and what the counts need.

    ``new_turn`` and ``illegal`` compare a message with the one before it.
    """
    rows = df.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                     F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # Parts by conversation serve both windows, so texts are shuffled once.
    rows = rows.repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return rows.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("place"),
        fault.alias("fault"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        (~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")).alias("illegal"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each conversation of a sorted partition; return the edits of changed messages."""

    def changed(conversation, marks: bytearray) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", id_type), ("place", pa.int64()), ("edits", pa.string()),
                            ("roles", pa.string())])
        edits = edits_by_message(len(marks), cheapest_repair(marks)[1])
        while rows := [(conversation, *row) for row in islice(edits, EDIT_ROWS)]:
            yield _batch(rows, schema)

    conversation, marks, id_type = None, bytearray(), None
    for batch in batches:
        id_type = batch.column(0).type
        for key, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != conversation and marks:
                yield from changed(conversation, marks)
                marks = bytearray()
            conversation = key
            marks += mark.encode()
    if marks:
        yield from changed(conversation, marks)


def repaired_messages(marked: DataFrame) -> DataFrame:
    """Every edit with its message: ``conv_id, place, step, edit, role, text, cost``.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, with an
    empty text).  ``place`` and ``step`` give the order.  Rows whose edit isn't D are
    the repaired conversations.  ``marked``: a saved table of ``marked_messages``.
    """
    initial = F.substring("role", 1, 1)
    fit = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    mark = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(fit)).otherwise(fit))
    id_type = marked.schema["conv_id"].dataType.simpleString()
    # A stated number of parts, since so few bytes would else be put together into one task.
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = (marked.select("conv_id", mark.alias("mark"), "place").repartition(tasks, "conv_id")
             .sortWithinPartitions("conv_id", "place")
             .mapInArrow(_edits, f"conv_id {id_type}, place long, edits string, roles string")
             .withColumnsRenamed({"conv_id": "_conv", "place": "_place"}))
    steps = marked.join(edits, marked["conv_id"].eqNullSafe(edits["_conv"])
                        & (marked["place"] == edits["_place"]), "left").select(
        "conv_id", "place", "role", "text", "fault", "roles",
        F.posexplode(F.split(F.coalesce("edits", F.lit("K")), "")).alias("step", "edit"))
    given = F.when(F.substring("roles", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    cost = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
            .otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(0)
                       + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)))
    return steps.select(
        "conv_id", "place", "step", "edit",
        F.when(F.col("edit").isin("R", "I"), given).otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        cost.cast("long").alias("cost"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost, audit and running digest of each conversation of a sorted partition."""
    conversation, cost, audit, digest, separator, schema = None, 0, bytearray(), hashlib.sha256(), b"", None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("cost", pa.int64()),
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])
        done = []
        for key, edit, price, message in zip(*(batch.column(c).to_pylist()
                                               for c in ("conv_id", "edit", "cost", "message"))):
            if key != conversation and audit:
                done.append((conversation, cost, audit.decode(), digest.hexdigest()))
                cost, audit, digest, separator = 0, bytearray(), hashlib.sha256(), b""
            conversation = key
            cost += price
            audit += edit.encode()
            if edit != "D":
                digest.update(separator + message.encode())
                separator = b"\n"
        if done:
            yield _batch(done, schema)
    if audit:
        yield _batch([(conversation, cost, audit.decode(), digest.hexdigest())], schema)


def repair_report(df: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of each conversation.

    ``df`` has the messages, with the default column names of ``marked_messages``.
    ``conversations`` has every ``conv_id`` to report, also those without messages.
    """
    marked = saved(marked_messages(df), "messages")
    repaired = repaired_messages(marked)
    id_type = marked.schema["conv_id"].dataType.simpleString()
    digests = (repaired.select("conv_id", "place", "step", "edit", "cost", F.when(
        F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("message"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
        .mapInArrow(_digests, f"conv_id {id_type}, cost long, audit string, repaired_sha256 string"))
    faults = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    # One grouping brings all parts together, also for rows without a conversation id.
    parts = conversations.select("conv_id").distinct()
    for part in (faults, digests):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = hashlib.sha256().hexdigest()
    audit = F.coalesce(F.max("audit"), F.lit(""))
    return parts.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
        audit.alias("audit"), F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256"))
