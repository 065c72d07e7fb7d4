"""Pack documents into training sequences of several permitted lengths.

Lengths are counted in byte tokens: the UTF-8 bytes of a text and one end
mark. A text longer than the longest sequence fills whole sequences first;
only its rest takes part in the packing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192)
# What a sequence costs in a training step besides its length, in tokens: a
# fixed part, and attention, which doubles the cost of a token at this length.
SEQUENCE_COST, ATTENTION_LENGTH = 64, 32768
# Rests packed together by one task, on average.
GROUP_ROWS = 50_000


def sequence_cost(capacity: int) -> float:
    """The cost of a training step over one sequence of ``capacity`` tokens."""
    return SEQUENCE_COST + capacity * (1 + capacity / ATTENTION_LENGTH)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``lengths`` into bins of the permitted capacities.

    Items come in decreasing order and go to the open bin that they fill best.
    If none has room, a bin is opened of the capacity that costs least for each
    token that can still be put into it. In the end every bin shrinks to the
    smallest capacity that holds its contents.

    Returns each item's bin and offset, and each bin's capacity.
    """
    order = np.argsort(-lengths, kind="stable")
    left = int(lengths.sum())
    spaces: list[tuple[int, int]] = []  # free room and number of the open bins, by room
    size: list[int] = []
    used: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in order.tolist():
        n = int(lengths[i])
        k = bisect_left(spaces, (n, -1))
        if k < len(spaces):
            room, b = spaces.pop(k)
        else:
            room = min((c for c in capacities if c >= n), key=lambda c: (cost(c) / min(c, left), c))
            b = len(size)
            size.append(room)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        left -= n
        if room > n:
            insort(spaces, (room - n, b))
    allowed = np.array(sorted(capacities))
    return bins, offsets, allowed[np.searchsorted(allowed, np.array(used, dtype=np.int64))]


def _pack_group(capacities: tuple[int, ...], cost: Callable[[int], float]):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("id", "ascending"), ("copy", "ascending")])
        lengths = group.column("length").to_numpy()
        bins, offsets, sizes = best_fit(lengths, capacities, cost)
        name = group.column("grp")[0].as_py()
        return pa.table({
            "id": group.column("id"), "copy": group.column("copy"), "start": group.column("start"), "length": group.column("length"),
            "sequence": pa.array([f"{name}:{b}" for b in bins.tolist()], pa.string()),
            "offset": pa.array(offsets, pa.int64()), "capacity": pa.array(sizes[bins] if len(bins) else bins, pa.int64())})
    return run


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost,
         id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every token of every document into a training sequence.

    Returns one row for each piece of a document: ``(id_col, copy, start,
    length, sequence, offset, capacity)``. The piece covers ``length`` tokens
    of the document from ``start`` on and lies at ``offset`` in its sequence of
    ``capacity`` tokens. Null texts are empty and consist of their end mark.
    Rows that repeat an id are told apart by ``copy``, from 1; equal lengths are
    placed by id and copy. Other columns are ignored.

    Rests are dealt to groups by a hash, ``group_rows`` to a group on average,
    so memory does not depend on the table's size.
    """
    longest = max(capacities)
    kind = docs.schema[id_col].dataType.simpleString()
    sizes = docs.groupBy(F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("total"))
    # Equal rows are counted first and numbered afterwards: the numbers stay the same if a task runs again.
    texts = sizes.agg(F.count("*").cast("int").alias("times")).select(
        "id", "total", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    whole = F.floor(F.col("total") / longest).cast("int")
    full = texts.select("id", "total", "copy", F.posexplode(F.array_repeat(F.lit(longest), whole)).alias("piece", "length")).select(
        "id", "copy", (F.col("piece").cast("long") * longest).alias("start"), F.col("length").cast("long"),
        F.concat_ws(":", F.lit("full"), F.coalesce(F.col("id").cast("string"), F.lit("null")), "total", "copy", "piece").alias("sequence"),
        F.lit(0).cast("long").alias("offset"), F.lit(longest).cast("long").alias("capacity"))
    groups = max(1, -(-docs.count() // group_rows))
    rests = texts.select("id", "copy", (whole.cast("long") * longest).alias("start"), (F.col("total") % longest).alias("length"),
                         F.pmod(F.xxhash64("id", "total", "copy"), F.lit(groups)).alias("grp")).where("length > 0")
    packed = rests.groupBy("grp").applyInArrow(
        _pack_group(tuple(capacities), cost),
        f"id {kind}, copy int, start long, length long, sequence string, offset long, capacity long")
    return packed.unionByName(full).withColumnRenamed("id", id_col)
