"""Removal of long passages that an earlier document already has, found by recompression."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import map_rows, saved, utf8
from actiwave.llm.recompression import anchors, word_hashes

LAST = (1 << 63) - 1


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _places(docs: DataFrame, window: int) -> DataFrame:
    """Per document: its word count, the SHA-256 of its words, and the names of its windows' anchors."""

    def make():
        def row_of(row: dict) -> dict:
            words = row["text"].split()
            return {"doc_id": row["doc_id"], "content": hashlib.sha256(b" ".join(words)).digest(),
                    "n_words": len(words), "names": _signed(anchors(word_hashes(words), window)[1])}
        return row_of

    return map_rows(docs, make, "doc_id long, content binary, n_words long, names array<long>",
                    pa.schema([("doc_id", pa.int64()), ("content", pa.binary()), ("n_words", pa.int64()),
                               ("names", pa.list_(pa.int64()))]))


def _packed(docs: DataFrame) -> DataFrame:
    """The words of each document, compressed for the shuffle."""

    def make():
        pack = zstandard.ZstdCompressor(level=1)
        return lambda row: {"doc_id": row["doc_id"], "packed": pack.compress(b" ".join(row["text"].split()))}

    return map_rows(docs, make, "doc_id long, packed binary",
                    pa.schema([("doc_id", pa.int64()), ("packed", pa.binary())]))


def _candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Start and 96-bit hash of each window whose anchor also occurs in another document."""

    def make():
        unpack = zstandard.ZstdDecompressor()

        def row_of(row: dict) -> dict:
            text = unpack.decompress(row["packed"])
            out = {"content": row["content"], "doc_id": row["doc_id"], "packed": row["packed"],
                   "starts": [], "high": [], "low": []}
            if hashlib.sha256(text).digest() == row["content"]:
                chosen, _, spans = anchors(word_hashes(text.split()), window)
                starts = np.flatnonzero(np.isin(chosen, np.array(row["names"], dtype=np.int64).view(np.uint64)))
                if len(starts):
                    out |= {"starts": starts.astype(np.int32), "high": _signed(spans.hashes(starts, window)),
                            "low": (spans.hashes(starts, window, 1) >> np.uint64(32)).astype(np.uint32).view(np.int32)}
            return out
        return row_of

    return map_rows(texts, make, "content binary, doc_id long, packed binary, starts array<int>, high array<long>, low array<int>",
                    pa.schema([("content", pa.binary()), ("doc_id", pa.int64()), ("packed", pa.binary()),
                               ("starts", pa.list_(pa.int32())), ("high", pa.list_(pa.int64())), ("low", pa.list_(pa.int32()))]))


def _without(texts: DataFrame, window: int) -> DataFrame:
    """Each text less the words that its repeated windows cover."""

    def make():
        unpack = zstandard.ZstdDecompressor()

        def row_of(row: dict) -> dict:
            words = unpack.decompress(row["packed"]).split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            starts = np.unique(np.array(row["repeated"], dtype=np.int64))
            change[starts] += 1
            change[starts + window] -= 1
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            text = b" ".join([words[i] for i in kept])
            return {"content": row["content"], "n_removed": len(words) - len(kept), "kept": text}
        return row_of

    return map_rows(texts, make, "content binary, n_removed long, kept binary",
                    pa.schema([("content", pa.binary()), ("n_removed", pa.int64()), ("kept", pa.binary())]))


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      with_text: bool = True) -> DataFrame:
    """Remove every word inside a ``window``-word passage that also starts in a document of smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the
    words left, joined by single spaces and, unless ``with_text`` is off,
    ``kept_text`` with these words, null where nothing changed.  Windows are
    judged on the input, so the result doesn't depend on any order of work.

    1. Recompression gives each window an anchor that equal windows share.
       Documents with the same words count once, as the one with the smallest
       id.  Only anchors found in two or more different texts go on.
    2. Windows at these anchors are hashed whole (96 bits) and the smallest id
       of each hash is joined back.  Minima combine before the shuffle.  They
       are stored before the join, so that both its sides are plain shuffles
       and adaptive execution can split a passage that many documents share.

    Null and empty texts have no words.  Rows of one id don't count against
    each other.  A null id counts as larger than all others.  Other columns
    are ignored.
    """
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc_id"), utf8(text_col).alias("text"))
    places = saved(_places(source, window), "passages")
    firsts = places.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    firsts = saved(firsts, "passages")
    named = (places.where(F.size("names") > 0).join(firsts, "content").where("doc_id = first_id")
             .select("content", "doc_id", F.explode("names").alias("name")))
    shared = saved(named.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("name"), "passages")
    wanted = named.join(shared, "name").groupBy("content", "doc_id").agg(F.collect_set("name").alias("names"))
    windows = saved(_candidate_windows(_packed(source).join(wanted, "doc_id"), window), "passages")

    each = windows.select("content", "doc_id", F.explode(F.arrays_zip("starts", "high", "low")).alias("w")).select(
        "content", "doc_id", "w.starts", "w.high", "w.low")
    smallest = saved(each.groupBy("high", "low").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                     .where("earliest < latest").drop("latest"), "passages")
    repeated = (each.join(smallest, ["high", "low"]).where("earliest < doc_id")
                .groupBy("content").agg(F.collect_list("starts").alias("repeated")))
    texts = windows.where(F.size("starts") > 0).select("content", "packed").join(repeated, "content")
    changed = _without(texts, window).select(
        "content", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
        *[F.col("kept").cast("string").alias("kept_text")] * with_text).dropDuplicates(["content"])

    whole = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    result = places.drop("names").join(firsts, "content").join(changed, "content", "left")
    return result.select(
        F.when(F.col("doc_id") < LAST, F.col("doc_id")).alias("doc_id"), "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("content")))).alias("kept_sha256"),
        *[F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text")] * with_text)
