"""Token totals that follow a corpus by signed changes instead of recounts."""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.llm.common import text_blocks, utf8
from actiwave.llm.tokenizer import default_folder, encoder

VOCABULARY = "word_bpe_49k.json"
KEYS = ("source", "lang", "tokenizer")


def token_counts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of every document; null and empty texts have none."""
    vocabulary = vocabulary or os.path.join(default_folder(), VOCABULARY)
    name = os.path.splitext(os.path.basename(vocabulary))[0]

    def run(batches):
        encode = encoder(vocabulary).encode
        for part in text_blocks(batches, "text"):
            counts = [len(x) for x in encode(part["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["source"], part["lang"], pa.array(counts, pa.int64())],
                                             names=["doc_id", "source", "lang", "tokens"])

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col("source").cast("string"), F.col("lang").cast("string"), utf8(text_col).alias("text"),
    ).mapInArrow(run, "doc_id long, source string, lang string, tokens long").select(
        "doc_id", "source", "lang", F.lit(name).alias("tokenizer"), "tokens")


class TokenLedger:
    """Additive totals of documents and tokens by source, language and tokenizer version.

    Each batch of changes is summed to one row for each key, written under a
    fresh attempt number, and then committed by one more row.  Only the first
    committed attempt of a batch counts, so a retried or half-finished commit
    changes nothing, and no file is ever replaced.  Totals are sums over these
    small rows; they never read the documents again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None,
               revised: tuple[DataFrame, DataFrame] | None = None) -> None:
        """Add ``inserted`` counts, take away ``deleted`` ones, and replace the first of ``revised`` by the second.

        All are tables as ``token_counts`` returns them.  Every row counts,
        also a repeated one; null keys form groups of their own.
        """
        signed = [(inserted, 1), (deleted, -1), *zip(revised or (), (-1, 1))]
        parts = [table.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.coalesce("tokens", F.lit(0))).alias("tokens"))
                 for table, sign in signed if table is not None]
        if not parts:
            raise ValueError("a batch needs changes")
        sums = reduce(DataFrame.unionAll, parts).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        sums.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.path}/changes")
        done = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
        done.write.mode("append").parquet(f"{self.path}/commits")

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens``, without keys whose documents are all gone."""
        counted = self.spark.read.parquet(f"{self.path}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (self.spark.read.parquet(f"{self.path}/changes").join(counted, "attempt", "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))
