"""Near-duplicate vectors by sorted passes over random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import runs, saved
from actiwave.llm.graph import connected_components

#: Hashes that are concatenated to one sort key.
BITS = 60
#: Each vector is compared with so many that follow it in a pass's order.
WINDOW = 64
#: Share of the pairs at exactly the least similarity that all passes together may miss.
MISSED = 1e-4
#: Vectors of one group that are compared with those of another block at a time.
BLOCK = 8192
VECTOR = "node long, space string, vector binary"


def vectors_of(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id``, ``space`` and ``vector``: unit vectors as bytes, and the label and length that they must share.

    Both are null for rows that can't be like any other: without a label or
    vector, of zeros only, or with components that are null or not finite.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, spaces = [], []
            for label, value in zip(batch["label"].to_pylist(), batch["vector"]):
                row = None
                if label is not None and value.is_valid and len(value) and not value.values.null_count:
                    own = value.values.to_numpy()
                    scale = np.abs(own).max()
                    if np.isfinite(scale) and scale > 0:
                        own = own / scale
                        row = own / np.sqrt(own @ own)
                vectors.append(None if row is None else row.tobytes())
                spaces.append(None if row is None else f"{label}/{len(row)}")
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(spaces, pa.string()), pa.array(vectors, pa.binary())],
                                             names=["vec_id", "space", "vector"])

    return table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector")).mapInArrow(run, "vec_id long, space string, vector binary")


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.float64).reshape(len(vectors), -1)


class Groups:
    """Groups of nodes that links have joined."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, node: int) -> int:
        above = self.above
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    def join(self, a: int, b: int) -> bool:
        """Whether the two weren't in one group before."""
        a, b = self.top(a), self.top(b)
        self.above[a] = b
        return a != b


def passes_needed(largest: int, least_cosine: float, window: int = WINDOW, missed: float = MISSED) -> int:
    """How many passes find a pair of that similarity among so many vectors, except with a chance of ``missed``.

    Two vectors meet in a window if they agree in as many leading hashes as it
    takes to tell a window's share of all vectors apart.  One hash tells them
    apart with a chance of their angle over a half turn.
    """
    agree = 1 - math.acos(min(1.0, max(-1.0, least_cosine))) / math.pi
    together = agree ** (1 + max(0.0, math.log2(max(largest, 1) / window)))
    return 1 if together >= 1 else math.ceil(math.log(missed) / math.log(1 - together))


def window_links(nodes: DataFrame, number: int, least_cosine: float, window: int = WINDOW, seed: int = 0) -> DataFrame:
    """One pass: verified pairs ``a``, ``b`` of vectors that are near each other in the order of their hashes.

    The hashes are the sides of random planes on which a vector lies.  Pairs
    whose ends are already joined through others in the same task are left
    out, so no more links than vectors result, also where all are alike.
    """
    def planes(size: int) -> np.ndarray:
        return np.random.default_rng([seed, number, size]).standard_normal((size, BITS))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = np.zeros(batch.num_rows, dtype=np.int64)
            sizes = np.array([len(v.as_buffer()) // 8 for v in batch["vector"]], dtype=np.int64)
            for size in np.unique(sizes).tolist():
                of_size = np.flatnonzero(sizes == size)
                sides.setdefault(size, planes(size))
                bits = matrix(batch["vector"].take(pa.array(of_size))) @ sides[size] > 0
                codes[of_size] = bits @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("node", "space", "vector")], pa.array(codes)], names=["node", "space", "vector", "code"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ids, rows = Groups(), np.zeros(0, dtype=np.int64), np.zeros((0, 0))
        for more, part in runs(batches, ["space"]):
            own, vectors = part["node"].to_numpy(), matrix(part["vector"])
            ids, rows = (np.r_[ids[-window:], own], np.r_[rows[-window:], vectors]) if more else (own, vectors)
            found: list[tuple[int, int]] = []
            for at in range(0, len(ids), window):
                near = np.argwhere(rows[at:at + window] @ rows[at:at + 2 * window].T >= least_cosine)
                near = near[(near[:, 0] < near[:, 1]) & (near[:, 1] <= near[:, 0] + window)] + at
                found += [(a, b) for a, b in zip(ids[near[:, 0]].tolist(), ids[near[:, 1]].tolist()) if groups.join(a, b)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in range(2)], names=["a", "b"])

    order = ["space", "code", "node"]
    return nodes.mapInArrow(hashed, f"{VECTOR}, code long").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, "a long, b long")


def link_counts(members: DataFrame, least_cosine: float, block: int = BLOCK) -> DataFrame:
    """``node`` and ``links``: how many vectors of a node's component are as similar to it, itself included.

    ``members`` has ``component``, ``node``, ``copies`` (vectors that the node
    stands for) and ``vector``.  Windows find enough links to join a group but
    not each one in a dense group, so here every member meets all others.  A
    large component is cut into blocks and each pair of blocks is a group of
    its own; only counts leave it.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    cut = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    keys = ["component", "low", "high"]
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector")

    def counted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        rows, first = matrix(table["vector"]), own == table["low"][0].as_py()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        links = np.zeros(len(ids), dtype=np.int64)
        for at in range(0, len(left), 1024):
            some = left[at:at + 1024]
            if table["low"][0] == table["high"][0]:
                links[some] = (rows[some] @ rows.T >= least_cosine) @ copies
            elif len(right):
                near = rows[some] @ rows[right].T >= least_cosine
                links[some] = near @ copies[right]
                links[right] += copies[some] @ near
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["node", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for more, part in runs(batches, keys):
            if parts and not more:
                yield counted(parts)
                parts = []
            parts.append(part)
        if parts:
            yield counted(parts)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(table: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Every vector with the number of others like it, and its group.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``least_cosine``.  Returns ``vec_id``, ``n_links`` (others linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own).

    Equal vectors are one node from the start, so copies never meet.  Sorted
    passes join nodes to groups; their number follows from the size of the
    largest label, so that a pair at the limit is missed with a chance of
    ``MISSED``, and no pair below the limit is ever linked.  Links are then
    counted exactly within each group.  The work for a group of unequal but
    similar vectors grows with the square of its size, in independent blocks.

    Vectors that are null, zero or hold null or infinite components, and those
    without a label, are linked with nothing.  Repeated rows are vectors like
    others and linked with each other.  A null id names no group unless the
    group has no other.  An empty table gives an empty result.  Other columns
    are ignored.
    """
    rows = saved(vectors_of(table, id_col, vector_col, label_col).withColumn("digest", F.md5("vector")), "vectors")
    usable = rows.where("vector is not null")
    nodes = saved(usable.groupBy("space", "digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                  .withColumn("node", F.monotonically_increasing_id()), "vectors")
    largest = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    slim = nodes.select("node", "space", "vector")
    links = saved(window_links(slim, 0, least_cosine), "vector-links")
    for number in range(1, passes_needed(largest, least_cosine)):
        links = links.unionAll(saved(window_links(slim, number, least_cosine), "vector-links"))
    members = saved(connected_components(links), "vector-groups").join(nodes, "node")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = link_counts(members.select("component", "node", "copies", "vector"), least_cosine)
    grouped = members.select("node", "component").join(names, "component").join(counts, "node").select("node", "component_id", "links")
    known = nodes.join(grouped, "node", "left").select(
        "space", "digest", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.select("vec_id", "space", "digest").join(known, ["space", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
