"""Token ids as Parquet list columns, in document order, readable column by column."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiwave.llm.common import text_blocks, utf8
from actiwave.llm.tokenizer import default_folder, encoder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Bytes of a row group and of a page.  Readers fetch pages by their index, so small pages make selective reads cheap.
ROW_GROUP, PAGE = 64 << 20, 256 << 10
#: Bytes of text that are encoded together.  More share the look-up of a word; encoding takes many times as much memory as the text.
ENCODED_BYTES = 3 << 20
SCHEMA = "shard int, position long, doc_id long, n_tokens int, ids array<int>"


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text", carry: tuple[str, ...] = ()) -> None:
    """Encode every text and write its ids, closed by ``end_id``, in ascending order of document id.

    Each file is one ``shard``: a range of document ids, in order, with the
    ``position`` of each document's first token within the shard.  Ids are
    dictionary-encoded where that is smaller and delta-encoded otherwise; row
    groups and pages have fixed sizes and pages are indexed, so that a reader
    can take single columns, or the documents of an id range, without the
    rest.  Texts are sorted before they are encoded, so nothing is encoded
    twice and only texts are shuffled.

    Null and empty texts give ``end_id`` alone.  Null ids come first.  A
    repeated row is written as often as it occurs.  An empty table gives files
    without rows.  Of
    other columns, those in ``carry`` are written too, unless their names are
    taken.
    """
    vocabulary = vocabulary or os.path.join(default_folder(), VOCABULARY)
    carried = [c for c in carry if c in docs.columns and c.lower() not in {"shard", "position", "doc_id", "n_tokens", "ids", "text"}]
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"), *[F.col(c).cast("string") for c in carried])
    schema = pa.schema([("shard", pa.int32()), ("position", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int32()),
                        ("ids", pa.list_(pa.int32())), *[(c, pa.string()) for c in carried]])

    def run(batches):
        encode, position, shard = encoder(vocabulary).encode, 0, TaskContext.get().partitionId()
        end = np.array([end_id], dtype=np.uint32)
        for part in text_blocks(batches, "text", ENCODED_BYTES):
            ids = encode(part["text"].to_pylist())
            sizes = np.array([len(x) + 1 for x in ids], dtype=np.int64)
            offsets = np.r_[0, np.cumsum(sizes)]
            flat = np.concatenate([x for own in ids for x in (own, end)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), shard, dtype=np.int32)), pa.array(position + offsets[:-1]), part["doc_id"],
                pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat.view(np.int32))),
                *[part[c] for c in carried]], schema=schema)
            position += int(offsets[-1])

    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, ", ".join([SCHEMA, *[f"`{c}` string" for c in carried]])).write.options(**{
        "parquet.writer.version": "v2", "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20),
        "parquet.block.size": str(ROW_GROUP), "parquet.page.size": str(PAGE), "compression": "zstd"}).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the number of tokens in all documents before.

    Offsets of the shards come from one sum per shard, which reads no ids.
    """
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.join(F.broadcast(totals.select("shard", before.alias("before"))), "shard").withColumn(
        "start", F.col("before") + F.col("position")).drop("before", "position", "shard")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def run(batches):
        for batch in batches:
            ids = batch["ids"]
            flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
