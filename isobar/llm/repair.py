"""Repair the structure of chat conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then user and
assistant in turn. Each turn may be kept, given another role or deleted, and empty turns
may be inserted; the cheapest way is a shortest path over (turns read, last role written).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of the edits; D, I, K and R stand for delete, insert, keep and another role.
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

# What was written last: nothing yet, or a turn of this role. The role that may follow it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}


def edits(role: str, fault: str, last: int) -> list[tuple[str, int, int]]:
    """Ways to deal with one turn after ``last``: edit, cost and what is written last then."""
    ways = [("D", DELETE, last)]
    if fault in (SOUND, TRUNCATED):
        more = UNFINISHED if fault == TRUNCATED else 0
        if role == "s" and last == NOTHING:
            ways.append(("K", more, SYSTEM))
        elif role == {USER: "u", ASSISTANT: "a"}[NEXT[last]]:
            ways.append(("K", more, NEXT[last]))
        ways.append(("R", RELABEL + more, NEXT[last]))
    return ways


_WAYS = {(r, f, last): edits(r, f, last) for r in "sua?" for f in (BLANK, DUPLICATE, TRUNCATED, SOUND) for last in range(4)}


@lru_cache(100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and its edits for a conversation, one letter per turn and inserted turn.

    An auction over node prices: the path from a node grows along arcs that its price just
    pays for; where none is left, the price rises to the cheapest way on and the path falls
    back by one node. Nodes are served from the end of the conversation, and a path that
    reaches a served node is complete. All prices are then exact costs to the end, so every
    arc that a price just pays for lies on a cheapest way; following the least letter at
    each node gives the alphabetically first of all cheapest edits.
    """
    n = len(roles)
    price = [0] * (4 * n + 4)

    def arcs(node: int) -> list[tuple[str, int, int]]:
        i, last = divmod(node, 4)
        ways = [("I", INSERT, 4 * i + NEXT[last])]
        if i < n:
            ways += [(edit, cost, 4 * i + 4 + then) for edit, cost, then in _WAYS[roles[i], faults[i], last]]
        return ways

    served = bytearray(4 * n + 4)
    served[4 * n + NOTHING] = served[4 * n + ASSISTANT] = 1
    for start in range(4 * n + 3, -1, -1):
        i, last = divmod(start, 4)
        if i < n and last == 3:  # start below every way on, but close, so that prices rise a few times only
            price[4 * i : 4 * i + 4] = [min(price[4 * i + 4 : 4 * i + 8])] * 4
        path = [start]
        while not served[path[-1]]:
            node = path[-1]
            cost, then = min((cost + price[then], then) for _, cost, then in arcs(node))
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(then)
        for node in path:
            served[node] = 1

    node, letters = NOTHING, []
    while node not in (4 * n + NOTHING, 4 * n + ASSISTANT):
        edit, _, node = min(arc for arc in arcs(node) if arc[1] + price[arc[2]] == price[node])
        letters.append(edit)
    return price[NOTHING], "".join(letters)


def _diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for marks in batch.column("marks").to_pylist():
            roles, faults = marks[::2], marks[1::2]
            illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
            rows.append((*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(roles, faults)))
        kinds = [pa.int64()] * 5 + [pa.string()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's edits, which come in a row before its turns."""
    edits, at, written, last, digest = "", 0, 0, NOTHING, None
    for batch in batches:
        out = []

        def write(conversation, role, text):
            nonlocal written, last
            digest.update(f"\n{role}:{text}".encode()[written == 0 :])
            written += 1
            last = SYSTEM if role[:1] == "s" else USER if role[:1] == "u" else ASSISTANT
            out.append((conversation, written, role, text, digest.hexdigest()))

        def insert(conversation):
            nonlocal at
            while edits[at : at + 1] == "I":
                at += 1
                write(conversation, ROLES[NEXT[last]], "")

        for conversation, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "role", "text"))):
            if plan is not None:
                edits, at, written, last, digest = plan, 0, 0, NOTHING, hashlib.sha256()
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    write(conversation, role if edit == "K" else ROLES[NEXT[last]], text)
            insert(conversation)
        columns = list(zip(*out)) if out else [()] * 5
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "position", "role", "text", "digest"])


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; NULL roles and texts read as one space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")).select(
        "*", F.substring("text", 1, 64).alias("head"), F.unhex(F.sha2("text", 256)).alias("name")
    )


ORDER = ["role", "head", "name"]


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits``. Turns are
    read in order of ``turn``, NULL first; turns of one number go by role and then text, so
    reruns agree. Only a turn's first fault counts: blank; duplicate (an earlier turn has
    the same role and text); truncated (it does not end in ``.``, ``!`` or ``?``). ``gaps``
    are missing turn numbers, ``illegal`` neighbours whose roles cannot follow each other.

    Turns travel without their texts, one conversation may span many tasks, and only two
    letters per turn come together in the end, about as many as ``edits`` has.
    """
    body = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = F.when(body == "", BLANK).when(~F.substring(body, -1, 1).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    light = _in_order(turns).withColumn("fault", fault).groupBy("conv_id", "turn", *ORDER, "fault").count()
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    first = light.groupBy(F.col("conv_id").alias("_c"), F.col("role").alias("_r"), F.col("name").alias("_n")).agg(F.min(number).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("role") == F.col("_r")) & (F.col("name") == F.col("_n"))
    marked = light.join(first, same).withColumn("again", number > F.col("first"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("?")
    later = F.concat(initial, F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE))
    marks = F.concat(F.when(F.col("again"), later).otherwise(F.concat(initial, "fault")), F.repeat(later, (F.col("count") - 1).cast("int")))

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), *map(F.col, ORDER)]
    placed = marked.select("conv_id", "turn", *ORDER, marks.alias("marks")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("conv_id", F.monotonically_increasing_id().alias("place"), "marks")
    together = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "marks"))), lambda x: x["marks"]), "")
    blocks = placed.groupBy("conv_id", F.shiftright("place", 12).alias("block")).agg(F.min("place").alias("place"), together.alias("marks"))
    whole = blocks.groupBy("conv_id").agg(together.alias("marks"))
    key = turns.schema["conv_id"].dataType.simpleString()
    repairs = whole.mapInArrow(
        _diagnose, f"conv_id {key}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits string"
    )
    numbers = turns.groupBy(F.col("conv_id").alias("_c")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    return repairs.join(numbers, F.col("conv_id").eqNullSafe(F.col("_c"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"
    )


def repaired_turns(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The conversations of ``turns`` after the ``edits`` that :func:`diagnose` found.

    Returns ``conv_id, position, role, text, digest``. ``digest`` is the SHA-256 of all
    ``role:text`` lines up to this turn, so equal beginnings of conversations have equal
    digests. It chains through the whole conversation, which one task therefore reads in
    order, a batch of turns at a time.
    """
    none = lambda *names: [F.lit(None).cast("string").alias(c) for c in names]
    plans = diagnosis.select("conv_id", F.lit(None).cast("bigint").alias("turn"), *none("role", "text", "head"), F.lit(None).cast("binary").alias("name"), "edits")
    rows = plans.unionByName(_in_order(turns).withColumn("edits", F.lit(None).cast("string")))
    order = [F.col("conv_id"), F.col("edits").isNull(), F.col("turn").asc_nulls_first(), *map(F.col, ORDER)]
    ordered = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "edits", "role", "text")
    key = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_apply, f"conv_id {key}, position bigint, role string, text string, digest string")
