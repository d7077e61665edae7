"""What a chain of filters removes in every order, from one truth table for each document."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import saved, utf8

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8; all others begin one.
CONTINUING = bytes(range(128, 192))


def is_short(text: bytes, words: list[bytes]) -> bool:
    """Fewer than 200 words."""
    return len(words) < 200


def is_repetitive(text: bytes, words: list[bytes]) -> bool:
    """Fewer than half as many distinct words as words."""
    return 100 * len(set(words)) < 50 * len(words)


def is_shouting(text: bytes, words: list[bytes]) -> bool:
    """Over two in a hundred characters are capitals A-Z."""
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return 100 * capitals > 2 * len(text.translate(None, CONTINUING))


def has_symbols(text: bytes, words: list[bytes]) -> bool:
    """Any character of ``#$%&*|``."""
    return len(text.translate(None, SYMBOLS)) < len(text)


#: Filters on a text alone, by letter; each returns whether the text fails.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {"A": is_short, "B": is_repetitive, "C": is_shouting, "D": has_symbols}
#: The filter that drops a document whose text an earlier one has.
COPY = "E"


def filter_failures(docs: DataFrame, filters: dict[str, Callable[[bytes, list[bytes]], bool]] | None = None,
                    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, an integer with a bit for each filter in order, the copy filter last.

    A document fails the copy filter if any document with a smaller id has the
    same text, so of each text the smallest id passes.  That takes one minimum
    for each text, which combines before the shuffle, and a join by document,
    so a text that a third of all documents share goes to no single task.
    Documents without an id are neither smaller nor larger than others and pass.
    """
    checks = list((filters or TEXT_FILTERS).values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch["text"]:
                text = value.as_py()
                words = text.split()
                failed.append(sum(check(text, words) << bit for bit, check in enumerate(checks)))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                                             names=["doc_id", "part", "failed", "digest"])

    judged = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                               utf8(text_col).alias("text")).mapInArrow(run, "doc_id long, part string, failed int, digest binary"), "filters")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.when(copy, F.col("failed") + (1 << len(checks))).otherwise(F.col("failed")).alias("failed"))


def survival_words(n_filters: int) -> np.ndarray:
    """For every set of failed filters, the word whose bit S says whether a document survives the subset S of filters."""
    subsets = np.arange(1 << n_filters)
    survives = (subsets[:, None] & subsets[None, :]) == 0
    return (survives.astype(np.uint64) << subsets.astype(np.uint64)).sum(axis=1, dtype=np.uint64).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition.

    Three words of one weight are added bit by bit into a sum of that weight
    and a carry of twice the weight, until at most two words of each weight
    are left; only those are taken apart into bits.
    """
    counts = np.zeros(32, dtype=np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * third:]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def subset_survivors(failures: DataFrame, n_filters: int, labels: dict[str, Column]) -> DataFrame:
    """``part``, ``label`` and ``survivors``, an array with the number of documents that survive each subset of the filters.

    ``labels`` names groups of documents by a condition.  Every part has a row
    for each label, with zeros if it has no such document.  At most five
    filters fit a word.
    """
    if n_filters > 5:
        raise ValueError("a 32-bit word holds the subsets of at most five filters")
    table = survival_words(n_filters)
    names = list(labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            words = table[batch["failed"].to_numpy()]
            member = [batch[name].to_numpy(zero_copy_only=False) for name in names]
            order = np.argsort(codes, kind="stable")
            cuts = np.r_[0, np.flatnonzero(np.diff(codes[order])) + 1, len(order)]
            rows = [(int(codes[order[a]]), name, positional_counts(words[order[a:b]][own[order[a:b]]]))
                    for a, b in zip(cuts, cuts[1:]) if b > a for name, own in zip(names, member)]
            yield pa.RecordBatch.from_arrays([
                parts.dictionary.take(pa.array([row[0] for row in rows], pa.int32())), pa.array([row[1] for row in rows], pa.string()),
                pa.array([row[2] for row in rows], pa.list_(pa.int64()))], names=["part", "label", "counts"])

    counted = failures.select("part", "failed", *[F.coalesce(test, F.lit(False)).alias(name) for name, test in labels.items()]).mapInArrow(
        run, "part string, label string, counts array<long>")
    return counted.groupBy("part", "label").agg(F.array(*[F.sum(F.get("counts", F.lit(s))) for s in range(1 << n_filters)]).alias("survivors"))


def filter_orders(letters: str) -> list[dict]:
    """Every step of every order: its filter's bit, and the subsets that applied before and after it."""
    steps = []
    for order in permutations(range(len(letters))):
        done = 0
        for step, bit in enumerate(order, 1):
            steps.append({"filter_order": "".join(letters[i] for i in order), "step": step, "bit": bit, "before": done, "after": done | 1 << bit})
            done |= 1 << bit
    return steps


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """For every part, order of the filters and step: what the step keeps and removes, and what it costs.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Returns ``part``,
    ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant`` (fails
    this filter but was removed earlier), ``unique_fails`` (fails no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here with quality 1, or
    toxic 1) and ``shapley`` (what this filter removes, summed over all
    orders).

    The documents are read once.  Each becomes a word that tells which subsets
    of the filters it survives; sums of these words by part and label answer
    for every order, so no filter runs twice.

    A null text is empty.  A null part counts as the part "".  A repeated
    document counts as often as it occurs and isn't a copy of itself; of
    repeated labels the largest count.  An empty table gives an empty result.
    Other columns are ignored.
    """
    letters = "".join(TEXT_FILTERS) + COPY
    n = len(letters)
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_failures(docs, None, id_col, text_col, part_col).join(known, "doc_id", "left")
    survivors = subset_survivors(failures, n, {"every": F.lit(True), "good": F.col("good"), "toxic": F.col("toxic")})
    by_part = survivors.groupBy("part").agg(*[F.first(F.when(F.col("label") == name, F.col("survivors")), ignorenulls=True).alias(name)
                                              for name in ("every", "good", "toxic")])
    full = (1 << n) - 1

    def removed(of: str, before: Column | int, after: Column | int) -> Column:
        return F.get(of, F.lit(before) if isinstance(before, int) else before) - F.get(of, F.lit(after) if isinstance(after, int) else after)

    def over_orders(bit: int) -> Column:
        """Each subset comes before this filter in so many orders."""
        return sum((F.lit(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())) * removed("every", s, s | 1 << bit)
                    for s in range(full + 1) if not s >> bit & 1), F.lit(0).cast("long"))

    step = "struct<filter_order:string,step:int,bit:int,before:int,after:int>"
    here = removed("every", F.col("s.before"), F.col("s.after"))
    return by_part.withColumn("shapley", F.array(*map(over_orders, range(n)))).withColumn(
        "fails", F.array(*[removed("every", 0, 1 << bit) for bit in range(n)])).withColumn(
        "alone", F.array(*[removed("every", full ^ 1 << bit, full) for bit in range(n)])).select(
        "*", F.explode(F.from_json(F.lit(json.dumps(filter_orders(letters))), f"array<{step}>")).alias("s")).select(
        "part", "s.filter_order", "s.step", F.get("every", F.col("s.after")).alias("kept"), here.alias("removed"),
        (F.get("fails", F.col("s.bit")) - here).alias("redundant"), F.get("alone", F.col("s.bit")).alias("unique_fails"),
        removed("good", F.col("s.before"), F.col("s.after")).alias("good_lost"),
        removed("toxic", F.col("s.before"), F.col("s.after")).alias("toxic_lost"), F.get("shapley", F.col("s.bit")).alias("shapley"))
