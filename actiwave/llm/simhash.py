"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiwave.llm.common import map_rows, saved, utf8
from actiwave.llm.graph import connected_components

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once; bounds the memory of a very long text.
BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: each bit is the majority of that bit over all its shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle counts as one shingle, a text without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts[at:at + BLOCK], last[at:at + BLOCK])]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every document."""

    def make():
        return lambda row: {"doc_id": row["doc_id"], "fingerprint": fingerprint(row["text"], shingle_words)}

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")), make,
                    "doc_id long, fingerprint long",
                    pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())]))


def _masks(weight: int) -> list[int]:
    """All 64-bit patterns with that many ones, as signed numbers."""
    return [int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)) for bits in combinations(range(BITS), weight)]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints within ``max_bits`` differing bits.

    Two fingerprints within the radius share a variant halfway between them:
    one reaches it by half the radius rounded down, the other by half rounded
    up.  So each fingerprint is dealt to all variants within the larger half.
    At a variant, everything is within the radius of any fingerprint that is
    within the smaller half; linking all to the smallest such one therefore
    loses no connection and makes no pairs beyond that.  A variant has at most
    as many fingerprints as the ball has points (65 for radius 2), however
    many documents share them.
    """
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    balls = [distinct.select("fingerprint", F.explode(F.array(*map(F.lit, _masks(weight)))).alias("mask"),
                             F.lit(weight <= inner).alias("inner")) for weight in range(outer + 1)]
    dealt = balls[0]
    for ball in balls[1:]:
        dealt = dealt.unionAll(ball)
    dealt = dealt.select("fingerprint", "inner", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    centre = F.min(F.when(F.col("inner"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (dealt.select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a != b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the documents reachable over links of at most
    ``max_bits`` differing fingerprint bits.

    Documents of equal fingerprints are one node from the start, so copies
    never meet each other in a shuffle.  Null and empty texts have fingerprint
    0 and are linked like others.  A repeated row is returned as often as it
    occurs; a null id stays null and never names a group, unless a group has
    no other id (then ``component_id`` is null).  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
