"""Text quality by the votes of similar labelled documents in a latent-semantic space."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import map_rows, utf8

#: Labelled documents that vote, so that what is broadcast stays under 2 MB.
VOTERS = 4000
DIMENSIONS = 48
TERMS = 1 << 11
NEIGHBOURS = 25
#: Similarities count by this power, so that the nearest neighbours decide.
SHARPNESS = 8
ROWS_PER_BATCH = 256

#: Character classes: capitals A, other letters a, digits 0, white space a space; other characters stand for themselves.
_CLASSES = bytes(65 if 65 <= i <= 90 else 97 if 97 <= i <= 122 or i >= 128 else 48 if 48 <= i <= 57 else 32 if i == 32 or 9 <= i <= 13 else i
                 for i in range(256))
_RUNS = re.compile(rb"(.)\1+")


def terms(text: bytes) -> dict[int, int]:
    """Hashed terms of a text and their counts: the shapes of its words (``Don't!!`` is ``Aa'a!``), alone and in pairs."""
    shapes = _RUNS.sub(rb"\1", text.translate(_CLASSES)).split()
    counts: dict[int, int] = {}
    for pair, n in Counter(zip([b"", *shapes], shapes)).items():
        for term in (b" ".join(pair), pair[1]):
            key = zlib.crc32(term) % TERMS
            counts[key] = counts.get(key, 0) + n
    return counts


def _weighted(rows: list[dict[int, int]], rarity: np.ndarray | None = None) -> np.ndarray:
    """Unit vectors of log counts, times the terms' rarity."""
    table = np.zeros((len(rows), TERMS), dtype=np.float32)
    for i, row in enumerate(rows):
        table[i, list(row)] = np.log1p(np.fromiter(row.values(), dtype=np.float32, count=len(row)))
    if rarity is not None:
        table *= rarity
    return _unit(table)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Labelled documents as latent-semantic unit vectors, and the projection that makes such vectors."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, rows: list[dict[int, int]]) -> np.ndarray:
        """The share of label 1 among the nearest voters, by similarity; 0 for texts without words."""
        if not len(self.labels):
            return np.zeros(len(rows))
        cosines = _unit(_weighted(rows, self.rarity) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS
        return (votes * self.labels[nearest]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)


def fit_voters(labelled: DataFrame, voters: int = VOTERS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Voters:
    """Take about ``voters`` labelled documents by a hash of their id and find the main directions of their terms.

    Rows without a label don't vote; labels are 0 or 1.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"), F.col(label_col).cast("long").alias("label"))
    n = rows.count()
    sample = rows.where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 < min(1.0, voters / max(n, 1)))

    def make():
        def row_of(row: dict) -> dict:
            counts = terms(row["text"])
            return {"doc_id": row["doc_id"], "label": row["label"], "terms": list(counts), "counts": list(counts.values())}
        return row_of

    chosen = map_rows(sample, make, "doc_id long, label long, terms array<int>, counts array<int>",
                      pa.schema([("doc_id", pa.int64()), ("label", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))
    known = sorted((row for row in chosen.collect() if row["terms"]), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    if not known:
        return Voters(*[np.zeros((0, 0), dtype=np.float32)] * 3, np.zeros(0))
    counts = [dict(zip(row["terms"], row["counts"])) for row in known]
    seen = np.bincount([term for row in counts for term in row], minlength=TERMS)
    rarity = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 1
    table = _weighted(counts, rarity)
    values, directions = np.linalg.eigh(table.T @ table)
    projection = directions[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return Voters(rarity, projection, _unit(table @ projection), np.array([row["label"] for row in known], dtype=np.float64))


def score_quality(docs: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every document.

    Each block of documents is multiplied with all voters, so neighbours are
    exact.  Whole texts count.  Null and empty texts score 0, as does
    everything if nobody votes.  A repeated row is returned as often as it
    occurs.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                scores = shared.value.scores([terms(text.as_py()) for text in part["text"]])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.clip(scores, 0, 1))], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")).mapInArrow(run, "doc_id long, score double")
