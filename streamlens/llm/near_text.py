"""Near duplicates of texts: banded minhash with sequential Bayesian verification.

1. Every text becomes a set of word shingles and a signature of minhashes.
   Texts with equal sets are one class; its smallest id stands for it.
2. Signatures are cut into bands. Texts that agree on a whole band meet in a
   bucket, whose smallest id is its centre. Each text is compared with the
   centres of its buckets only, so a bucket of any size costs a comparison a
   member.
3. A comparison reads the signatures batch by batch. It stops as soon as the
   posterior probability that the similarity reaches the threshold falls
   under ``miss``; what survives is decided on the full sets.
4. Two members of a bucket can be alike though neither is like the centre.
   Where the members around a centre are not yet in one component, the pairs
   between different components are compared too, block by block.
5. Connected components over all confirmed links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.prefilter import likely_in
from streamlens.llm.scratch import Scratch
from streamlens.llm.shingles import _PLACES, _stream, mix, shingle_sets, slices

HASHES, BANDS, BAND_ROWS, BATCH = 128, 25, 5, 32
MISS = 1e-5
# A block of texts that one task holds: at most so many, with so many shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 4096, 2_000_000
CENTRE_PARTS = 64
# Texts or pairs, with their whole sets, that a task holds outside such blocks.
BATCH_TEXTS = 1000

_FACTORS = (_stream(3, HASHES) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (_stream(4, HASHES) >> np.uint64(32)).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minhashes of a set of shingle hashes."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(high), 2048):
        values = _FACTORS[:, None] * high[None, k:k + 2048] + _OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    # 16 bits are enough to tell values apart, and halve what a comparison moves.
    return least.astype(np.uint16)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature."""
    parts = signatures[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    return mix((parts * _PLACES[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + _PLACES[None, 8:8 + BANDS])


def least_matches(threshold: float, miss: float) -> list[int]:
    """Matches needed after each batch of minhashes to go on comparing.

    With a uniform prior, the similarity after ``m`` matches of ``n`` follows
    Beta(m + 1, n - m + 1), and P(similarity >= t) = P(Binomial(n + 1, t) <= m).
    """
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` of their union in common."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _features(words: int, with_sets: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                signatures = np.stack([signature(s) for s in sets])
                columns = {"id": part.column("id").cast(pa.int64()), "n_shingles": pa.array(map(len, sets), pa.int64()),
                           "signature": pa.array([s.tobytes() for s in signatures], pa.binary())}
                if with_sets:
                    columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
                else:
                    columns["set_id"] = pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary())
                    keys = band_keys(signatures).view(np.int64).ravel()
                    columns["bands"] = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), keys)
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _compare_pairs(percent: int, miss: float):
    needed = least_matches(percent / 100, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES)
                           for c in ("signature_a", "signature_b"))
            rows, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for k, least in enumerate(needed):
                own = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (left[rows, own] == right[rows, own]).sum(axis=1)
                rows, matches = rows[matches >= least], matches[matches >= least]
            sets = [batch.column(c) for c in ("shingles_a", "shingles_b")]
            linked = [i for i in rows.tolist()
                      if _alike(*(np.frombuffer(s[i].as_py(), np.uint64) for s in sets), percent)]
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))
    return run


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _compare_block(percent: int, miss: float):
    """Link the texts of a block that lie in different components.

    Rows with ``minor`` set are compared with all rows. A pair that shares
    several buckets is left to the first one that it shares.
    """
    needed = least_matches(percent / 100, miss)

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        centre = block.column("centre")[0].as_py()
        minor = block.column("minor").to_numpy()
        ids, comps = block.column("id").to_numpy(), block.column("component").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        marks = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
        keys = band_keys(marks)
        centres = np.array(block.column("centres").to_pylist(), dtype=np.int64)
        _, parent = np.unique(comps, return_index=True)
        first_of = dict(zip(comps[parent].tolist(), parent.tolist(), strict=True))
        parent = [first_of[c] for c in comps.tolist()]
        found = []
        for i in np.flatnonzero(minor).tolist():
            rows = np.flatnonzero(comps != comps[i])
            matches = np.zeros(len(rows), np.int64)
            for k, least in enumerate(needed):
                own = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (marks[rows, own] == marks[i, own]).sum(axis=1)
                rows, matches = rows[matches >= least], matches[matches >= least]
            shared = keys[rows] == keys[i]
            here = shared.any(axis=1) & (centres[i][shared.argmax(axis=1)] == centre)
            for j in rows[here][np.argsort(-matches[here])].tolist():
                a, b = _root(parent, i), _root(parent, j)
                if a != b and _alike(sets[i], sets[j], percent):
                    parent[a] = b
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def _meetings(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks of members around the same centre whose components differ.

    The members outside a centre's largest component meet all its members.
    Both sides are dealt into blocks of bounded size, one task each.
    """
    sized = members.groupBy("centre", "component").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    largest = sized.groupBy("centre").agg(
        F.max_by("component", F.struct("texts", "component")).alias("main"), F.count("*").alias("components"),
        F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles"),
        F.max(F.struct("texts", "component", "shingles")).alias("top")).where("components > 1")

    def blocks(texts, shingles):
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES, F.lit(1.0))).cast("int")

    open_ = largest.select("centre", "main", blocks(F.col("texts"), F.col("shingles")).alias("all_blocks"), blocks(
        F.col("texts") - F.col("top.texts"), F.col("shingles") - F.col("top.shingles")).alias("minor_blocks"))
    # A centre's members are spread over several tasks, each with its own copy of the centre's row.
    spread = open_.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CENTRE_PARTS - 1))))
    rows = members.withColumn("deal", F.xxhash64("id")).withColumn("part", F.pmod("deal", F.lit(CENTRE_PARTS)).cast("int"))
    rows = rows.join(spread, ["centre", "part"])

    def dealt(df, minor):
        own, other = ("minor_blocks", "all_blocks") if minor else ("all_blocks", "minor_blocks")
        mine = F.pmod("deal", F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        df = df.select("centre", "id", "component", F.lit(minor).alias("minor"), mine.alias("mine"), every.alias("theirs"))
        i, j = ("mine", "theirs") if minor else ("theirs", "mine")
        return df.select("centre", "id", "component", "minor", F.col(i).alias("i"), F.col(j).alias("j"))

    # In a single block, members outside the largest component meet each other as they are.
    others = rows.where("component = main OR all_blocks > 1")
    return dealt(rows.where("component != main"), True).unionByName(dealt(others, False)).join(sets, "id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, miss: float = MISS) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` of their union.

    Returns ``(id_col, n_shingles, component_id, kept)``, one row for each row
    of ``docs`` with an id: the smallest id reachable by links, and whether the
    row is that one. Null and blank texts have no shingles, link with nothing
    and are kept. Rows with a null id are left out; rows that repeat an id are
    one text each in the comparison but share the id's component, and the
    caller removes repeated ids before it relies on ``kept``. Other columns
    are ignored, whatever their names.

    ``miss`` bounds the chance that a comparison drops a true link early.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    schema = "id long, n_shingles long, signature binary"
    with Scratch(spark, "near-text", BATCH_TEXTS) as scratch:
        marked = scratch.keep(texts.mapInArrow(
            _features(words, False), schema + ", set_id binary, bands array<long>"), "signatures")
        classes = scratch.keep(marked.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id")), "classes")
        keys = marked.join(classes, ["set_id", "id"], "left_semi").select("id", F.posexplode("bands").alias("band", "key"))
        keys = keys.dropDuplicates(["id", "key"])
        buckets = keys.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
        met = scratch.keep(keys.join(buckets.select("key", "centre"), "key").select("id", "band", "centre"), "met")
        pairs = met.where("id != centre").select("id", "centre").distinct()
        wanted = met.select("id").distinct()
        sets = likely_in(texts, wanted, ["id"]).mapInArrow(_features(words, True), schema + ", shingles binary")
        sets = scratch.keep(sets.join(wanted, "id", "left_semi").dropDuplicates(["id"]), "sets")

        def side(x):
            return sets.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("shingles").alias(f"shingles_{x}"))

        pairs = pairs.select(F.col("centre").alias("a"), F.col("id").alias("b"))
        links = scratch.keep(pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(
            _compare_pairs(percent, miss), "a long, b long"), "links")

        known = connected_components(links)
        around = met.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("band", "centre"))).alias("by_band"))
        around = around.select("id", F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.coalesce(
            F.try_element_at("by_band", k), F.lit(-1).cast("long"))).alias("centres"))
        members = pairs.select(F.col("a").alias("centre"), F.col("b").alias("id")).join(
            sets.select("id", "n_shingles"), "id").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
        blocks = _meetings(members, sets.join(around, "id"))
        more = blocks.groupBy("centre", "i", "j").applyInArrow(_compare_block(percent, miss), "a long, b long")
        links = scratch.keep(links.unionByName(more), "all-links")

        found = connected_components(links)
        named = classes.join(found, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
        result = marked.select("id", "n_shingles", "set_id").join(named, "set_id", "left").select(
            F.col("id").alias(id_col), "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
        return scratch.result(result.withColumn("kept", F.col(id_col) == F.col("component_id")))
