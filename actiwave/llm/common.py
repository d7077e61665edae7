"""What the corpus operators share: row-wise Arrow functions and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.session import fresh_dir

#: Rows that one output batch holds, so that a worker's memory doesn't follow the size of an input batch.
ROWS_PER_BATCH = 128
#: Bytes of text that are worked on together where that saves time.
BLOCK_BYTES = 8 << 20


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: str, arrow: pa.Schema) -> DataFrame:
    """Apply a per-row function in Arrow batches.

    ``make`` is called once per task and returns the function of one row, so
    that models and caches are loaded where they are used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist([row_of(row) for row in rows], schema=arrow)

    return df.mapInArrow(run, schema)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut into blocks of about ``size`` bytes of text, however long single texts are."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Rows of equal keys, which stand together, batch by batch, and whether they go on from the batch before."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch[key].dictionary_encode().indices.to_numpy() for key in keys]
        cuts = np.flatnonzero(np.any([np.diff(code) != 0 for code in codes], axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            part = batch.slice(a, b - a)
            key = tuple(part[name][0].as_py() for name in keys)
            yield key == last, part
            last = key


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later steps then depend on files that outlive an executor, and an
    expensive step runs once however often its result is used.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text_col: str) -> Column:
    """A text column as its UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
