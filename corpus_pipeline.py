"""From raw documents to token files: the stages of preparing a training corpus, in order.

Every stage takes the documents that the one before it kept and returns those
that it keeps, with all their columns; the first one also removes boilerplate
lines from their texts.  The last one writes them as token ids and returns
where each document went.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.llm import decontamination, line_rules, mixing, queries, simhash, token_files
from actiwave.llm.common import saved
from actiwave.session import fresh_dir
from actiwave.sources.tables import read_table

#: Share of all tokens that the mixture takes, each document at most once.
MIXED_SHARE = 0.9


def _keep(docs: DataFrame, decide: Callable[[DataFrame, str], DataFrame], how: str = "left_semi") -> DataFrame:
    """The rows whose key ``decide`` returns (or doesn't, for an anti join).

    The key is the document's id; documents without one get a high number from
    their text, so that they are judged by themselves too.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    own: Column = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), own))
    return keyed.join(decide(keyed, key).select(F.col("doc_id").alias(key)), key, how).select(key, *docs.columns)


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat themselves, are too short, or consist of their host's boilerplate; cut its lines from the others."""
    kept = line_rules.quality_rules(docs, carry=[c for c in docs.columns if c != "text"]).where("kept")
    return kept.select(*[F.col("text") if c == "text" else F.col("carried")[c].alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    kept = _keep(docs, lambda keyed, key: simhash.near_duplicates(keyed, id_col=key).where("doc_id = component_id"))
    return kept.dropDuplicates(kept.columns[:1]).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = read_table(spark, tables, "benchmark")
    return _keep(docs, lambda keyed, key: decontamination.benchmark_matches(keyed, items, id_col=key), "left_anti").select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Trim languages and sources that weigh more than others."""
    return _keep(docs, lambda keyed, key: mixing.mix(
        queries.with_tree(keyed.select(key, "lang", "source", "text")), share=MIXED_SHARE, epochs=1, id_col=key).where("copies > 0")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents as token ids and return each one's place, length and checksum in the files."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(docs, path, carry=("lang", "source"))
    return token_files.token_checksums(token_files.read_tokens(spark, path))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("mixture", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables), "pipeline")
    return docs
