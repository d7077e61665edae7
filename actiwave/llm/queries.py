"""The corpus operators applied to stored tables, each as a job of (session, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.llm import (
    decontamination, filter_audit, language_id, line_rules, mixing, quality_votes, secrets, simhash, source_divergence, substrings, token_files,
    token_ledger, vector_duplicates,
)
from actiwave.session import fresh_dir
from actiwave.sources.tables import read_table

#: A document counts as good from this score on.
GOOD = 0.3


def _fold(folds: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return substrings.repeated_passages(read_table(spark, tables, "documents"), with_text=False)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of credentials in every document."""
    found = secrets.find_secrets(read_table(spark, tables, "documents"))
    names = F.array(*map(F.lit, secrets.KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("known", "random")).alias("spans"), F.size("random").cast("long").alias("n_random"))


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, through a ledger of signed changes."""
    ledger = token_ledger.TokenLedger(spark, fresh_dir(spark, "token-ledger"))
    ledger.commit("documents", inserted=token_ledger.token_counts(read_table(spark, tables, "documents")))
    return ledger.totals()


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures of every document, whether the quality rules keep it, and its text without boilerplate lines."""
    return line_rules.quality_rules(read_table(spark, tables, "documents"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids, read them back, and report each one's place, length and checksum."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables, "documents"), path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or with a few edits."""
    return decontamination.benchmark_matches(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def with_tree(docs: DataFrame) -> DataFrame:
    """Documents with the two columns that mixing needs besides language and source.

    The domain is the source's name without its number, the size the number of words.
    """
    return docs.withColumns({"domain": F.regexp_replace("source", "[0-9]+$", ""), "tokens": F.regexp_count("text", F.lit("[^ \t-\r]+"))})


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document so that languages, and sources within them, weigh the same."""
    return mixing.mix(with_tree(read_table(spark, tables, "documents").select("doc_id", "lang", "source", "text")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on two of three folds."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", _fold(3) == 1)
    model = language_id.fit_languages(docs.where("not held_out"))
    return language_id.identify_languages(docs, model).withColumn("held_out", _fold(3) == 1)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, from the votes of labelled ones in four of five folds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    scored = quality_votes.score_quality(docs, quality_votes.fit_voters(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_distances(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words are from the other sources of its language, and which terms are typical of it."""
    return source_divergence.source_divergence(read_table(spark, tables, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's near duplicates of the same label: how many it has, and its group."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source in every order, and how many good and toxic documents that costs."""
    return filter_audit.filter_interactions(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
