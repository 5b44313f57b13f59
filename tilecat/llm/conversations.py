"""Repairs the structure of conversations at the least cost.

A good conversation has an optional system turn and then user and assistant turns in alternation.
Edits keep a turn, give it another role, delete it or insert an empty one, each at its cost.  The
cheapest edits come from weighted CYK parsing.  The grammar is in Chomsky normal form; a symbol
``[p, q]`` derives the turns that lead a conversation from phase p to phase q:

    [p, q] -> [p, r] [r, q]      [p, q] -> one edited turn, with insertions behind it

Cells hold the least (cost, edits) of each symbol for an interval of turns and are combined
bottom-up by length.  As a parse passes some phase at every point, any split of an interval gives
its best cell, so each interval is split once and a conversation of n turns needs n cells, not n².

Turns are dealt out by ranges of (conversation, turn), without their texts.  A conversation with a
third of all turns so lies on many tasks, each of which parses its own interval; the cells of the
intervals are combined last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecat.llm.texts import stored
from tilecat.session import PARTITION_BYTES, input_bytes, task_count

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Phases of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Phases that may come before a role's turn, by the role's initial.
BEFORE = {"s": (NOTHING,), "u": (NOTHING, SYSTEM, ASSISTANT), "a": (USER,)}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"

#: For each first phase, the least (cost, edits) by last phase.
Cell = list[dict[int, tuple[int, str]]]
COUNTS = ["blank", "duplicate", "truncated", "illegal"]


def joined(left: Cell, right: Cell) -> Cell:
    """The best cell of an interval from those of its two parts."""
    out = []
    for starts in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, edits) in starts.items():
            for last, (more, rest) in right[middle].items():
                old = best.get(last)
                if old is None or cost + more < old[0] or (cost + more == old[0] and edits + rest < old[1]):
                    best[last] = (cost + more, edits + rest)
        out.append(best)
    return out


def _insertions() -> Cell:
    """All that insertions alone can do: one or two turns lead from any phase to a later one."""
    one = [{p: (0, "")} | {AFTER[r]: (INSERT, "I") for r in "ua" if p in BEFORE[r]} for p in range(4)]
    return joined(one, one)


INSERTIONS = _insertions()


def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn; blank and repeated turns have to go, cut-off ones cost more when they stay."""
    cell: Cell = [{p: (DELETE, "D")} for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault else 0
        for role in "sua":
            for p in BEFORE[role]:
                if role == initial:
                    cell[p][AFTER[role]] = (extra, "K")
                elif role in ROLES:
                    cell[p][AFTER[role]] = (extra + RELABEL, "R")
    return joined(cell, INSERTIONS)


class Interval:
    """A parsed run of turns of one conversation, longer the more turns are added."""

    def __init__(self) -> None:
        self.cells: list[tuple[int, Cell]] = []
        self.counts = dict.fromkeys(COUNTS, 0)
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.first_role, self.last_role = None, None

    def add(self, initial: str, fault: str | None, turn: int | None, cell: Cell) -> None:
        if self.last_role is None:
            self.first_role = initial
        else:
            self.counts["illegal"] += self.last_role + initial not in ("su", "ua", "au")
        self.last_role = initial
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        size = 1
        while self.cells and self.cells[-1][0] == size:  # two intervals of one length become one
            cell, size = joined(self.cells.pop()[1], cell), 2 * size
        self.cells.append((size, cell))

    def cell(self) -> Cell:
        whole = self.cells[-1][1]
        for _, cell in self.cells[-2::-1]:
            whole = joined(cell, whole)
        return whole


PART = ("part int, blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long, "
        "first_role string, last_role string, cell array<struct<start: int, last: int, cost: long, edits: string>>")


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with the two hashes that tell whether role and text are equal within a conversation."""
    seeds = F.lit(0), F.lit(1)
    hashes = [F.xxhash64(s, F.col("conv_id").isNull(), "conv_id", _text("role"), F.lit("\n"), _text("text")) for s in seeds]
    return turns.select("conv_id", F.col("turn").cast("long"), _text("role").alias("role"), _text("text").alias("text"),
                        hashes[0].alias("mark"), hashes[1].alias("check"))


def parse_intervals(turns: DataFrame) -> DataFrame:
    """The parsed intervals of all conversations: ``conv_id`` and the columns of :data:`PART`."""
    core = F.btrim("text", F.lit(BLANKS))
    light = _marked(turns).select("conv_id", "turn", "role", "mark", "check", (core == "").alias("blank"),
                                  F.right(core, F.lit(1)).isin(".", "!", "?").alias("ended"))
    # null turns come first, so they are the least here too
    least = F.when(F.count("turn") == F.count(F.lit(1)), F.min("turn"))
    several = light.groupBy("mark", "check").agg(F.count(F.lit(1)).alias("n"), least.alias("seen_at")).where("n > 1")
    known = light.join(several, ["mark", "check"], "left")
    later = F.col("n").isNotNull() & F.col("turn").isNotNull() & (F.col("seen_at").isNull() | (F.col("turn") > F.col("seen_at")))
    order = ["conv_id", "turn", "role", "mark", "check"]
    tasks = max(task_count(turns.sparkSession), -(-input_bytes(turns) // PARTITION_BYTES))
    dealt = known.select(*order, "blank", "ended", later.alias("later")).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    id_type = turns.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, cells, last, open_now, done = TaskContext.get().partitionId(), {}, None, None, []
        for batch in batches:
            for conv, turn, role, mark, check, blank, ended, later in zip(*(c.to_pylist() for c in batch.columns)):
                if open_now is None or conv != last[0]:
                    done += [(last[0], open_now)] if open_now else []
                    open_now, last = Interval(), None
                repeated = later or last == (conv, mark, check)
                fault = "blank" if blank else "duplicate" if repeated else None if ended else "truncated"
                last, kind = (conv, mark, check), (role[:1], fault)
                if kind not in cells:
                    cells[kind] = turn_cell(*kind)
                open_now.add(*kind, turn, cells[kind])
            yield _rows(done, part)
            done = []
        if open_now:
            yield _rows([(last[0], open_now)], part)

    schema = T.StructType([id_type, *T.StructType.fromDDL(PART)])
    arrow = pa.schema(_arrow_fields(schema))

    def _rows(intervals: list[tuple], part: int) -> pa.RecordBatch:
        rows = [{id_type.name: conv, "part": part, **i.counts, "turns": i.turns, "first_turn": i.first_turn,
                 "last_turn": i.last_turn, "first_role": i.first_role, "last_role": i.last_role,
                 "cell": [{"start": s, "last": q, "cost": c, "edits": e} for s, ends in enumerate(i.cell())
                          for q, (c, e) in ends.items()]} for conv, i in intervals]
        return pa.RecordBatch.from_pylist(rows, schema=arrow)

    return dealt.mapInArrow(run, schema)


def _arrow_fields(schema: T.StructType) -> list[pa.Field]:
    from pyspark.sql.pandas.types import to_arrow_schema

    return list(to_arrow_schema(schema))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): faults and cheapest repair.

    Turns are taken by ``turn``, nulls first, equal numbers by role and then in a fixed order.  A turn is
    ``blank`` without text, else ``duplicate`` if an earlier one has its role and text, else ``truncated`` if it
    does not end in ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours that may not follow each other, ``gaps``
    the turn numbers left out.  ``audit`` has a letter for each edit in order (Keep, Relabel, Delete, Insert), of
    equally cheap repairs the least by letters.  Null roles and texts count as empty.
    """
    parts = parse_intervals(turns)
    fields = [c for c in parts.columns if c != "conv_id"]
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("parts"))
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")])
    arrow = pa.schema(_arrow_fields(schema))

    def one(conv, parts: list[dict]) -> dict:
        cell, turns, illegal = INSERTIONS, 0, 0
        role = last = first = None
        for part in parts:
            piece: Cell = [{}, {}, {}, {}]
            for entry in part["cell"]:
                piece[entry["start"]][entry["last"]] = (entry["cost"], entry["edits"])
            cell = joined(cell, piece)
            illegal += role is not None and role + part["first_role"] not in ("su", "ua", "au")
            role = part["last_role"]
            if part["first_turn"] is not None:
                turns += part["turns"] - (last == part["first_turn"])
                first, last = part["first_turn"] if first is None else first, part["last_turn"]
        cost, audit = min(cell[NOTHING][q] for q in (NOTHING, ASSISTANT) if q in cell[NOTHING])
        sums = {c: sum(p[c] for p in parts) for c in COUNTS}
        return {"conv_id": conv, "gaps": 0 if first is None else last - first + 1 - turns, **sums,
                "illegal": sums["illegal"] + illegal, "cost": cost, "audit": audit}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_pylist([one(*r) for r in rows], schema=arrow)

    return whole.mapInArrow(run, schema)


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, ``role``, ``text`` and the ``edit`` that made them.

    ``plan`` comes from :func:`plan_repairs` for the same turns.  The turns of a conversation come in order and in
    one partition, through which they stream: a turn's new role depends on those before it.
    """
    rows = _marked(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plan.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:-1]], "audit")
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "mark", "check"]
    dealt = rows.union(heads).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "audit")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("place long, role string, text string, edit string")])
    arrow = pa.schema(_arrow_fields(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, before = None, "", 0, 0, None
        for batch in batches:
            out = []

            def write(edit: str, role: str, text: str | None) -> None:
                nonlocal place, before
                if edit != "K":
                    role = ROLES["a" if before == "u" else "u"]
                out.append({"conv_id": conv, "place": place, "role": role, "text": text, "edit": edit})
                place, before = place + 1, role[:1]

            for own, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:
                    conv, audit, at, place, before = own, edits, 0, 0, None
                else:
                    if audit[at] != "D":
                        write(audit[at], role, text)
                    at += 1
                while audit[at:at + 1] == "I":
                    write("I", "", "")
                    at += 1
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return dealt.mapInArrow(run, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`apply_repairs` as lines ``role:text``: ``conv_id``, ``repaired_sha256``."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = pa.schema(_arrow_fields(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            out = []
            for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    out += [{"conv_id": conv, "repaired_sha256": digest.hexdigest()}] if digest else []
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(out, schema=arrow)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "repaired_sha256": digest.hexdigest()}], schema=arrow)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text for each ``conv_id`` of ``conversations``, without turns or not."""
    plan = stored(plan_repairs(turns), "repairs")
    texts = digests(apply_repairs(turns, plan))
    asked = conversations.select("conv_id").distinct()
    rows = asked.join(plan, asked["conv_id"].eqNullSafe(plan["conv_id"]), "left").drop(plan["conv_id"])
    rows = rows.join(texts, rows["conv_id"].eqNullSafe(texts["conv_id"]), "left").drop(texts["conv_id"])
    counts = ["gaps", *COUNTS, "cost"]
    return rows.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                       F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
