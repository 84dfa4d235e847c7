"""Repairing the turn structure of conversations at least cost.

A sound conversation is empty, or an optional system turn and then user and assistant in
turns, ending with the assistant. Four edits lead there: keep a turn (K), give
it another role (R), delete it (D), insert an empty one (I). Blank and repeated
turns must be deleted. Of the cheapest lists of edits the one that is least as text is taken.

The roles seen so far matter only through the last one, so four states tell all: nothing
yet, after the system, after the user, after the assistant. The edits are found by divide
and conquer: least costs from the front and from the back meet in the middle of the
conversation, the best state there splits it into two smaller ones. Memory is then
linear in the number of turns, with a few bytes each, not in turns times states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.rows import map_batches, slices
from tessera.session import run_dir

BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

#: States: nothing yet, after the system, after the user, after the assistant.
NEW, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that need not be the system's.
NEXT = {NEW: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Marks of a turn: the initial of its role, upper case if its text breaks off; one that must go; the end.
BAD, END = "-", "$"
#: Digest of a conversation without turns.
NOTHING = hashlib.sha256().hexdigest()
#: Roles that may follow each other.
PAIRS = {"su", "ua", "au"}


def _edges(mark: str) -> list[list[tuple[int, int, str]]]:
    """For each state before a turn: (state after it, cost, edits), insertions before the turn included."""
    found = []
    for state in NEXT:
        best: dict[int, tuple[int, str]] = {}
        for n in range(3):  # more insertions only lead round in a circle
            cost, edits, options = n * INSERT, "I" * n, []
            if mark == END:
                options = [(ASSISTANT, 0, "")] if state in (NEW, ASSISTANT) else []
            else:
                options.append((state, DELETE, "D"))
                if mark != BAD:
                    more, role = UNFINISHED * mark.isupper(), STATES.get(mark.lower())
                    options.append((NEXT[state], REROLE + more, "R"))
                    if role == NEXT[state] or role == SYSTEM and state == NEW:
                        options.append((role, more, "K"))
            for after, more, edit in options:
                best[after] = min(best.get(after, (1 << 62, "")), (cost + more, edits + edit))
            state = NEXT[state]
        found.append([(after, *least) for after, least in best.items()])
    return found


EDGES = {mark: _edges(mark) for mark in "suaxSUAX" + BAD + END}


def _forward(marks: str, start: int, stop: int, state: int) -> dict[int, tuple[int, int]]:
    """Least cost of every state at ``stop``, and how its edits rank among those of the other states."""
    best = {state: (0, 0)}
    for mark in marks[start:stop]:
        found: dict[int, tuple] = {}
        for before, (cost, rank) in best.items():
            for after, more, edits in EDGES[mark][before]:
                option = cost + more, rank, edits
                if after not in found or option < found[after]:
                    found[after] = option
        # Edits up to a turn end with what was done to it, so none is the beginning of another.
        order = sorted({option[1:] for option in found.values()})
        best = {after: (option[0], order.index(option[1:])) for after, option in found.items()}
    return best


def _backward(marks: str, start: int, stop: int, state: int) -> dict[int, int]:
    """Least cost from every state at ``start`` to ``state`` at ``stop``."""
    best = {state: 0}
    for mark in reversed(marks[start:stop]):
        found = {}
        for before, edges in enumerate(EDGES[mark]):
            costs = [more + best[after] for after, more, _ in edges if after in best]
            if costs:
                found[before] = min(costs)
        best = found
    return best


def _edits(marks: str, start: int, stop: int, first: int, last: int) -> str:
    if stop - start == 1:
        return next(edits for after, _, edits in EDGES[marks[start]][first] if after == last)
    middle = (start + stop) // 2
    front, back = _forward(marks, start, middle, first), _backward(marks, middle, stop, last)
    _, _, state = min((cost + back[state], rank, state) for state, (cost, rank) in front.items() if state in back)
    return _edits(marks, start, middle, first, state) + _edits(marks, middle, stop, state, last)


def repair(marks: str) -> tuple[int, str]:
    """Least cost and edits for the marks of a conversation's turns."""
    marks += END
    return _forward(marks, 0, len(marks), NEW)[ASSISTANT][0], _edits(marks, 0, len(marks), NEW, ASSISTANT)


#: Short conversations have few different forms.
repair_short = lru_cache(maxsize=1 << 15)(repair)


def audit(numbers: list[int | None], roles: str, faults: str, digests: list[int]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost and edits of one conversation.

    Each turn has its number, the initial of its role, a fault ("b" for a blank text, "t" for
    one that breaks off) and a digest of role and text.
    """
    seen, marks = set(), []
    duplicate = 0
    for role, fault, digest in zip(roles, faults, digests):
        again = digest in seen
        seen.add(digest)
        duplicate += again and fault != "b"
        marks.append(BAD if again or fault == "b" else role.upper() if fault == "t" else role)
    fixed = "".join(marks)
    known = {n for n in numbers if n is not None}
    cost, edits = (repair_short if len(fixed) < 64 else repair)(fixed)
    return (max(known) - min(known) + 1 - len(known) if known else 0, faults.count("b"), duplicate,
            sum(map(str.isupper, fixed)), sum(a + b not in PAIRS for a, b in zip(roles, roles[1:])), cost, edits)


def _ordered_keys(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``digest``, which orders turns that share number and role."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("digest"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with its turns, and the cheapest edits that repair it.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns by their first
    fault), illegal (neighbours whose roles may not follow each other), cost, edits. Turns go by
    number, nulls first, then by role and a digest of the text. A null role or text counts as
    empty, a null conv_id is one conversation. A few bytes of every turn are shuffled, not its text.
    """
    rows = _ordered_keys(turns)
    initial, said = F.substring("role", 1, 1), F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    turn = F.struct("turn", "role", "digest", F.when(initial.isin(*STATES), initial).otherwise("x").alias("initial"),
                    fault.alias("fault"))
    listed = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .select("conv_id", F.col("turns.turn").alias("numbers"), F.array_join("turns.initial", "").alias("roles"),
                      F.array_join("turns.fault", "").alias("faults"), F.col("turns.digest").alias("digests")))
    out = StructType([listed.schema["conv_id"]] + [StructField(name, LongType()) for name in
                     ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [StructField("edits", StringType())])
    kinds = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *lists = (column.to_pylist() for column in batch.columns)
            rows = [(conv, *audit(*turns)) for conv, *turns in zip(ids, *lists)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds.types)],
                                             schema=kinds)

    return map_batches(listed, run, out)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits in ``audits``: conv_id, place (from 0), role, text.

    Turns of a conversation follow each other in order within one partition. They stream through
    it behind their edits, so a long conversation needs memory for its edits only.
    """
    rows = _ordered_keys(turns).withColumn("edits", F.lit(None).cast("string"))
    heads = audits.select("conv_id", *(F.lit(None).cast(rows.schema[name].dataType).alias(name)
                                       for name in ("turn", "role", "text", "digest")), "edits")
    # A null comes first, so the edits of a conversation stand before its turns.
    ordered = (rows.unionByName(heads).withColumn("is_turn", F.col("edits").isNull()).repartition("conv_id")
               .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest").select("conv_id", "role", "text", "edits"))
    out = StructType([rows.schema["conv_id"], StructField("place", LongType()), StructField("role", StringType()),
                      StructField("text", StringType())])
    kinds = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, roles = "", 0, 0, ("user", "assistant")
        for part in slices(batches, "text"):
            made = []
            for conv, role, text, new in zip(*(column.to_pylist() for column in part.columns)):
                if new is not None:
                    edits, at, place = new, 0, 0
                    # An odd number of turns starts with the system's.
                    roles = ("assistant", "user") if (len(new) - new.count("D")) % 2 else ("user", "assistant")
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        made.append((conv, place, role if edit == "K" else roles[place % 2], text))
                        place += 1
                while edits[at:at + 1] == "I":
                    made.append((conv, place, roles[place % 2], ""))
                    at, place = at + 1, place + 1
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds.types)], schema=kinds)

    return map_batches(ordered, run, out)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of ``role:text`` lines, for turns as ``repaired_turns`` returns them.

    A conversation without turns has no row.
    """
    out = StructType([repaired.schema["conv_id"], StructField("sha256", StringType())])
    kinds = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = digest = None
        for part in batches:
            done = []
            for conv, place, role, text in zip(*(column.to_pylist() for column in part.columns)):
                if not place:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode("utf-8", "replace"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds.types)], schema=kinds)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], kinds.types[0]), pa.array([digest.hexdigest()])], schema=kinds)

    return map_batches(repaired, run, out)


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with a digest of its repaired turns, ``repaired_sha256``."""
    spark = turns.sparkSession
    path = run_dir(spark, "turn-audits")
    # Stored, since the edits are applied and reported.
    audit_conversations(turns).write.parquet(path)
    audits = spark.read.parquet(path)
    digests = digest_conversations(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "id")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select(*audits.columns, F.coalesce("sha256", F.lit(NOTHING)).alias("repaired_sha256")))
