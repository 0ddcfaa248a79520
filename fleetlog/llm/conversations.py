"""Repairing the structure of conversations: at most one opening system turn, then user and assistant in turn.

The cheapest repair comes from weighted interval parsing.  A symbol of the grammar is a pair of states: what
was said last before a span of turns and at its end.  In Chomsky normal form each symbol [p, q] is either
one turn, kept, given another role or deleted, or two neighbouring spans [p, r] [r, q].  Turns can be
inserted at either end of a span, so cells are closed under insertion.  A span's cell holds, for each symbol,
the least (cost, audit), where the audit names the edits.  Cells are combined bottom-up, from spans of one turn
to spans of twice as many each time: there is a rule for every r, so wherever a span is split, the parses are
the same, and one split is enough.

Spark orders the turns, finds faults and joins the edits back to the texts.  Only one or two letters a turn
reach the parser, and long conversations are ordered in parts.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.session import materialize

#: Turn numbers that are ordered together.
TURNS_PER_PART = 256
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: State after each turn: nothing said, system, user or assistant spoke last; a conversation may end in ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
#: Neighbouring roles of an intact conversation.
LEGAL = ("su", "ua", "au")

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Least (cost, audit) of each symbol.
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Of equally dear audits of one symbol none is the start of another, as they cover the same turns; so the
    least audit of both spans is made of the least of each.
    """
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in best or (cost + more, audit + rest) < best[p, q]):
                best[p, q] = cost + more, audit + rest
    return best


@cache
def insertions() -> Cell:
    """Cells of a span without turns: whatever can be inserted there."""
    one: Cell = {(p, p): (0, "") for p in range(4)}
    one |= {(p, q): (INSERT_COST, "I") for (p, role), q in AFTER.items() if role in ROLES}
    return combine(one, combine(one, one))


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """Cells of one turn: ``role`` is its role's initial, ``fault`` is ``-``, ``t`` (truncated) or ``x`` (must go)."""
    cell: Cell = {(p, p): (DELETE_COST, "D") for p in range(4)}
    if fault != "x":
        extra = TRUNCATED_COST if fault == "t" else 0
        for (p, new), q in AFTER.items():
            edits = [(extra, "K")] if new == role else []
            edits += [(REROLE_COST + extra, "R")] if new in ROLES else []
            if edits:
                cell[p, q] = min(edits)
    return combine(combine(insertions(), cell), insertions())


def parse(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; ``turns`` has two letters a turn, as ``turn_cell`` takes them."""
    spans = [turn_cell(*turns[k : k + 2]) for k in range(0, len(turns), 2)] or [insertions()]
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[2 * len(pairs) :]
    return min(spans[0][START, q] for q in ENDS if (START, q) in spans[0])


def repaired_roles(turns: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For every turn of the repaired conversation: which one it was (none if inserted), and its role if new."""
    state, at = START, 0
    for edit in audit:
        new = "a" if state == USER else "u"
        if edit == "K":
            new = turns[2 * at]
        if edit != "D":
            state = AFTER[state, new]
            yield None if edit == "I" else at, None if edit == "K" else ROLES[new]
        at += edit != "I"


def _same(a: DataFrame, b: DataFrame, null_safe: str, *columns: str) -> Column:
    condition = a[null_safe].eqNullSafe(b[null_safe])
    for c in columns:
        condition &= a[c] == b[c]
    return condition


def mark_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """Turns with their ``fault`` and their place: ``part``, and ``n`` from 0 in it.

    The first of these faults counts: ``blank``, ``duplicate`` (role and text came earlier in the conversation),
    ``truncated`` (ends without . ! or ?).  Turns without a number come first; equal numbers are ordered by
    role and text.
    """
    rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    written = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    fault = (F.when(written == "", "blank").when(F.col("_again"), "duplicate")
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated"))
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(1 << 62)))
    order = Window.partitionBy("conv", "part").orderBy("turn", "role", "text", "_again")
    return (rows.withColumn("_again", again).withColumn("fault", fault).withColumn("part", part)
            .withColumn("n", F.row_number().over(order) - 1).drop("_again"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of ``mark_turns``: its faults, cost and audit, and its repaired turns' origins."""
    initial = F.left("role", F.lit(1))
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                       F.when(F.col("fault").isNull(), "-").when(F.col("fault") == "truncated", "t").otherwise("x"))
    counts = ["blank", "duplicate", "truncated"]
    parts = marked.groupBy("conv", "part").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("n", letters.alias("letters"))))["letters"], "").alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("distinct"),
        *(F.count_if(F.col("fault") == c).alias(c) for c in counts))
    whole = parts.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("part", "turns"))).alias("parts"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct"), F.lit(0)).alias("gaps"), *(F.sum(c).alias(c) for c in counts))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            illegal, costs, audits, origins = [], [], [], []
            for parts in batch.column("parts").to_pylist():
                turns = "".join(p["turns"] for p in parts)
                places = [(p["part"], n) for p in parts for n in range(len(p["turns"]) // 2)]
                roles = turns[::2]
                illegal.append(sum(roles[k : k + 2] not in LEGAL for k in range(len(roles) - 1)))
                cost, audit = parse(turns)
                costs.append(cost)
                audits.append(audit)
                origins.append([(*(places[at] if at is not None else (None, None)), role) for at, role in repaired_roles(turns, audit)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv", "gaps", *counts)), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                 pa.array(audits, pa.string()),
                 pa.array(origins, pa.list_(pa.struct([("part", pa.int64()), ("n", pa.int32()), ("new_role", pa.string())])))],
                ["conv", "gaps", *counts, "illegal", "cost", "audit", "origins"])

    numbers = ", ".join(f"{c} long" for c in ("gaps", *counts, "illegal", "cost"))
    schema = T.StructType([marked.schema["conv"], *T.StructType.fromDDL(
        f"{numbers}, audit string, origins array<struct<part: long, n: int, new_role: string>>").fields])
    return whole.mapInArrow(repair, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repairs each conversation at the least cost, so that its roles are an optional system turn, then user and
    assistant in turn.

    Keeping a turn costs nothing, a new role (user or assistant) 2, a deletion 3 and an inserted empty turn 2;
    blank and repeated turns must go, and truncated ones that stay cost 1 more.  Returns two tables:

    * one row per conversation: ``id_col``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
      ``truncated`` turns, ``illegal`` neighbours, ``cost``, and ``audit``: the edits in order by their initials
      (Keep, Rerole, Delete, Insert), of equally cheap ones the first in ASCII order;
    * the repaired turns: ``id_col``, ``position`` from 0, role and text.

    A null text is blank; a null or unknown role has to change.  Turns without a conversation id form one
    conversation.  Repeated rows are repeated turns; other columns are ignored; no turns give empty tables.
    """
    marked = materialize(mark_turns(turns, id_col, turn_col, role_col, text_col), "marked-turns")
    plans = materialize(plan_repairs(marked), "conversation-repairs")
    origins = plans.select("conv", F.posexplode("origins").alias("position", "origin")).select("conv", "position", "origin.*")
    old = origins.where(F.col("part").isNotNull())
    kept = old.join(marked, _same(old, marked, "conv", "part", "n")).select(
        old.conv, "position", F.coalesce("new_role", "role").alias("role"), "text")
    added = origins.where(F.col("part").isNull()).select("conv", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    repaired = kept.unionAll(added).toDF(id_col, "position", role_col, text_col)
    return plans.drop("origins").withColumnRenamed("conv", id_col), repaired


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, in column ``repaired_sha256``.

    A digest has to read its text in order, so a conversation's turns stream through one task, which holds one
    batch of them at a time.
    """
    lines = repaired.select(F.col(id_col).alias("conv"), "position", F.concat_ws(":", role_col, text_col).alias("line"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv: object, found: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([found])], [id_col, "repaired_sha256"])

        now, running, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if running is None or conv != now:
                    if running is not None:
                        yield row(now, running.hexdigest())
                    now, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
        if running is not None:
            yield row(now, running.hexdigest())

    schema = T.StructType([T.StructField(id_col, repaired.schema[id_col].dataType), T.StructField("repaired_sha256", T.StringType())])
    return lines.repartition("conv").sortWithinPartitions("conv", "position").mapInArrow(digest, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text): faults, cost, audit and the repaired text's digest.

    ``repaired_sha256`` is that of an empty text where no turn was left.
    """
    plans, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (plans.join(digests, _same(plans, digests, "conv_id"), "left")
            .select(*(plans[c] for c in plans.columns), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")))
