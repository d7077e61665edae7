"""Quality rules from repetition: within a document, and of lines across the documents of a host."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import saved

SPACE = "[ \t-\r]+"
WINDOW = 5
#: Words that are hashed together to recognise an edited line.
MARK_WORDS = 3


@dataclass(frozen=True)
class Limits:
    """What a document may not exceed or fall below.

    A line is a candidate if it occurs in more than ``max_documents``
    different texts of its host; edited copies of it are recognised by the
    hashes of their words.  Near copies mustn't condemn each other, so
    these documents are compared by what else they say: by the smallest hash of
    ``MARK_WORDS`` consecutive words outside all such lines.  Near copies
    mostly share it or say nothing else, unlike documents rarely share it,
    however little or much they say.  A candidate is boilerplate if more than
    ``max_documents`` documents, and at least ``min_unlike`` of them, differ so.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 100
    min_unlike: float = 0.25
    min_left_share: float = 0.3


def _repeated_words(words: Column, ordered: Column) -> Column:
    """Words inside windows that occur twice or more, from the (hash, position) list in order."""
    twice = F.filter(ordered, lambda w, i: (F.get(ordered, i + 1)["hash"] == w["hash"])
                     | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"] == w["hash"])))
    starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, at: F.struct(
        (at + WINDOW).alias("end"), (a["n"] + at + WINDOW - F.greatest(at, a["end"])).alias("n")))
    return covered["n"]


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def _host(host_col: str) -> Column:
    return F.coalesce(F.col(host_col).cast("string"), F.lit(""))


def _normal(line: Column) -> Column:
    """A line as it is compared: in lower case, with digits and white space as one space."""
    return F.trim(F.regexp_replace(F.lower(line), "[ \t-\r0-9]+", " "))


def _marked(lines: Column) -> Column:
    """For each normalised line its ``hash``, ``words``, and as ``low`` and ``high`` the smallest and largest hash of consecutive words.

    Edited copies of a line mostly share one of the two.  Each step is a
    transform of its own, so that a line is split and hashed once.
    """
    split = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.split(line, " ").alias("words")))
    hashed = F.transform(split, lambda own: F.struct(own["hash"].alias("hash"), F.size(own["words"]).alias("words"), F.when(
        F.size(own["words"]) < MARK_WORDS, F.array(own["hash"])).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(own["words"]) - MARK_WORDS),
            lambda i: F.xxhash64(*[F.get(own["words"], i + k) for k in range(MARK_WORDS)]))).alias("hashes")))
    return F.transform(hashed, lambda own: F.struct(
        own["hash"].alias("hash"), own["words"].alias("words"), F.array_min(own["hashes"]).alias("low"), F.array_max(own["hashes"]).alias("high")))


def _key(doc_id: Column, host: Column, content: Column) -> Column:
    """What tells documents apart; as a struct, it also matches where the id is null."""
    return F.struct(doc_id.alias("doc_id"), host.alias("host"), content.alias("content"))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per document: its counts, and the hash, word count and marks of each normalised line."""
    text = _text(text_col)
    split = docs.select(
        F.col(id_col).alias("doc_id"), _host(host_col).alias("host"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]")).alias("lines"))
    hashed = split.select(
        "doc_id", "host", "words", "lines",
        F.xxhash64("text").alias("content"), F.size("words").alias("n_words"),
        (F.length("text") - F.length(F.regexp_replace("text", "[^ \t-\r]+", ""))).alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    return ordered.select(
        "doc_id", "host", "content", F.col("n_words").cast("long"), F.col("word_chars").cast("long"), F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("words"), F.col("ordered")), F.lit(0)).cast("long").alias("n_repeat_words"),
        _marked(F.transform("lines", _normal)).alias("lines"))


def quality_rules(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", carry: Sequence[str] = ()) -> DataFrame:
    """Remove the boilerplate lines of each host, and judge every document by its repetition and by what is left.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_boilerplate_words``,
    ``base_failed``, ``kept`` and ``text``, which is the text without its
    boilerplate lines; the measures are those of the whole text.  The columns
    named in ``carry`` follow as fields of the struct ``carried``.

    Lines are compared in lower case, with digits and white space as one
    space, through 64-bit hashes.  The documents of each (host, line) are
    counted with partial sums, so a host or line with a large share of all
    rows isn't gathered anywhere.  A document is rejected if it fails its own
    limits, or if less than ``min_left_share`` of its words remain without
    boilerplate lines.

    Null and empty texts have no words and fail.  A null host is a host of
    its own.  A repeated row is judged as often as it occurs.  Documents are
    read twice, so that texts are moved only once, to meet their judgement.
    """
    measured = saved(text_measures(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "measures")
    lines = measured.select("row", "host", "content", F.explode("lines").alias("own")).select(
        "row", "host", "content", F.col("own.hash").alias("line"), F.col("own.words").alias("words"), "own.low", "own.high")
    candidates = saved(lines.groupBy("host", "line").agg(F.countDistinct("content").alias("texts"), F.first("low").alias("low"), F.first("high").alias("high"))
                       .where(F.col("texts") > limits.max_documents), "boilerplate")
    others = lines.join(candidates, ["host", "low"], "left_anti").join(candidates, ["host", "high"], "left_anti").groupBy("row").agg(F.min("low").alias("says"))
    unlike = lines.select("row", "host", "line").join(candidates, ["host", "line"]).join(others, "row").groupBy("host", "line", "texts").agg(
        F.countDistinct("says").alias("unlike"))
    boilerplate = saved(unlike.where((F.col("unlike") > limits.max_documents) & (F.col("unlike") >= limits.min_unlike * F.col("texts")))
                        .select("host", "line"), "boilerplate")
    removed = lines.join(boilerplate, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("n_boilerplate_words"), F.collect_set("line").alias("removed"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    judged = measured.join(removed, "row", "left").fillna(0, ["n_boilerplate_words"]).withColumn(
        "base_failed", (F.col("n_words") < limits.min_words)
        | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))).select(
        _key(F.col("doc_id"), F.col("host"), F.col("content")).alias("key"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words", "base_failed",
        (~F.col("base_failed") & (left >= limits.min_left_share * F.col("n_words"))).alias("kept"), "removed").dropDuplicates(["key"])
    carried = [F.struct(*carry).alias("carried")] if carry else []
    texts = docs.select(_key(F.col(id_col), _host(host_col), F.xxhash64(_text(text_col))).alias("key"), F.col(text_col).cast("string").alias("text"), *carried)
    others = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("removed", F.xxhash64(_normal(line))))
    return texts.join(judged, "key").select(
        "key.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words", "base_failed", "kept",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(others, "\n")).alias("text"),
        *(["carried"] if carry else []))
