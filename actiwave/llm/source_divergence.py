"""How far the word use of each source is from that of the others in its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actiwave.llm.common import runs, saved, utf8

#: A term belongs to a language's vocabulary if so many of its documents have it.
MIN_DOCUMENTS = 10
#: Terms that are reported for each source.
TOP_TERMS = 10
#: Chances are whole numbers of billionths, computed in two steps whose product this is.
STEPS = (32_000, 31_250)
SCALE = STEPS[0] * STEPS[1]
#: Counted terms that a worker holds before it passes them on, and postings that are scattered together.
HELD_TERMS = 500_000
SLICE = 1 << 20

#: Letters in lower case and all characters beyond ASCII are kept; everything else parts terms.
_TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` (occurrences) and ``documents`` (those with the term).

    Terms are counted where the documents are read, so what is shuffled grows
    with the vocabulary.  Every pair of language and source also has a row
    with a null term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), (words, documents) in counts.items():
                terms = [None, *(word.decode(errors="replace") for word in words)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
                    + [pa.array(terms, pa.string()), pa.array([0, *words.values()], pa.int64()), pa.array([0, *(documents[word] for word in words)], pa.int64())],
                    names=["lang", "source", "term", "count", "documents"])
            counts.clear()

        for batch in batches:
            groups: dict[tuple[str, str], list[list[bytes]]] = {}
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                groups.setdefault((lang, source), []).append(text.as_py().translate(_TERM_BYTES).split())
            for key, texts in groups.items():
                words, documents = counts.setdefault(key, (Counter(), Counter()))
                words.update(chain.from_iterable(texts))
                documents.update(chain.from_iterable(map(set, texts)))
            if sum(len(words) for words, _ in counts.values()) > HELD_TERMS:
                yield from held()
        yield from held()

    def name(column: str, alias: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(alias)

    partial = docs.select(name(lang_col, "lang"), name(source_col, "source"), utf8(text_col).alias("text")).mapInArrow(
        run, "lang string, source string, term string, count long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def chance(count: Column, total: Column, vocabulary: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * vocabulary)) in whole numbers, by long division, so that nothing overflows."""
    first = (count + 2) * STEPS[0]
    size = F.greatest(total + 2 * vocabulary, F.lit(1))
    return 1 + F.call_function("div", first, size) * STEPS[1] + F.call_function("div", first % size * STEPS[1], size)


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))"""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def scatter(base: np.ndarray, group: np.ndarray, term: np.ndarray, p: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group in turn, sums over all terms that belong to its distances from every group.

    The arrays ``group``, ``term`` and ``p`` are postings: the chance of a
    term in a group that has it; in other groups it is that group's ``base``.
    A group goes through its terms, and along each term's row of the
    term-major index adds to one accumulator with a cell for every peer.

    Terms that a group or its peer lacks aren't in that index, so a baseline
    stands for them.  The accumulator starts as if nobody had any term, then
    as if only the group had its own; where the index shows a peer with the
    term, that is corrected.  The second array is what the group's own terms
    change if the peer lacks them, which the peer's sums need as well.
    """
    by_term, by_group = np.lexsort((group, term)), np.lexsort((term, group))
    index_group, index_p = group[by_term], p[by_term]
    n_terms = int(term.max()) + 1 if len(term) else 0
    starts = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    rows = np.searchsorted(group[by_group], np.arange(len(base) + 1))
    for g in range(len(base)):
        own = by_group[rows[g]:rows[g + 1]]
        nobody = _distance(base[g], base)
        alone = np.zeros(len(base), dtype=np.int64)
        for chance_here, times in zip(*np.unique(p[own], return_counts=True)):
            alone += times * (_distance(chance_here, base) - nobody)
        accumulator = n_terms * nobody + alone
        first, lengths = starts[term[own]], starts[term[own] + 1] - starts[term[own]]
        at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        peer, q, mine = index_group[at], index_p[at], np.repeat(p[own], lengths)
        np.add.at(accumulator, peer, _distance(mine, q) - _distance(mine, base[peer]) - _distance(base[g], q) + nobody[peer])
        yield accumulator, alone


def group_distances(postings: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``peer`` and ``value``: the distance of each two sources of a language, summed over its vocabulary.

    ``postings`` has ``lang``, ``source``, ``term`` and ``p``; a source's row
    with a null term has the chance of the terms that it lacks.  Distances are
    sums over terms, so a language is cut into slices of its terms, and only
    the sums of each slice are shuffled.
    """
    terms, bases = postings.where("term is not null"), postings.where("term is null")
    slices = bases.select("lang").distinct().join(terms.groupBy("lang").agg(F.ceil(F.count("*") / SLICE).alias("n")), "lang", "left").select(
        "lang", F.coalesce("n", F.lit(1)).alias("slices"))
    sliced = terms.join(slices, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice"), "source", "term", "p").unionAll(
        bases.join(slices, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "source", "term", "p"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for more, part in runs(batches, ["lang", "slice"]):
            if parts and not more:
                yield from scattered(pa.Table.from_batches(parts))
                parts = []
            parts.append(part)
        if parts:
            yield from scattered(pa.Table.from_batches(parts))

    def scattered(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lacking = table["term"].is_null()
        peers, own = table.filter(lacking), table.filter(pc.invert(lacking))
        names = peers["source"].combine_chunks()
        group = pc.index_in(own["source"], names).to_numpy().astype(np.int64)
        term = own["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        lang = pa.array([table["lang"][0].as_py()] * len(names), pa.string())
        for g, (sums, alone) in enumerate(scatter(peers["p"].to_numpy(), group, term, own["p"].to_numpy())):
            this = names.take(pa.array([g] * len(names)))
            yield pa.RecordBatch.from_arrays([lang, this, names, pa.array(sums)], names=["lang", "source", "peer", "value"])
            yield pa.RecordBatch.from_arrays([lang, names, this, pa.array(alone)], names=["lang", "source", "peer", "value"])

    return sliced.repartition("lang", "slice").sortWithinPartitions("lang", "slice").mapInArrow(
        run, "lang string, source string, peer string, value long").where("source != peer").groupBy("lang", "source", "peer").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How far each source's use of terms is from the others of its language, and the terms that set it apart.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in
    lower case.  A language's vocabulary are the terms in at least
    ``MIN_DOCUMENTS`` of its documents.  A source's chance p of a term is
    1 + floor(SCALE * (count + 2) / (all + 2 * vocabulary)), and the distance
    of two chances floor((p - q)^2 / (p + q)), all in whole numbers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows of part ``pair`` give every other source of the language and the sum
    of distances over the vocabulary; those of part ``term`` the ``TOP_TERMS``
    terms that are most typical of the source, by the distance from the
    language as a whole.  Ranks go by value, then by item.

    Null languages, sources and texts count as "".  A source without terms is
    compared like others; without a vocabulary all sums are 0.  A repeated row
    counts as often as it occurs.  An empty table gives an empty result.
    Other columns are ignored.
    """
    counts = saved(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    common = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("documents").alias("in_documents"), F.sum("count").alias("in_lang")).where(F.col("in_documents") >= MIN_DOCUMENTS).drop("in_documents")
    postings = saved(counts.drop("documents").join(common, ["lang", "term"]), "term-counts")
    langs = saved(common.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("in_lang").alias("lang_total")), "term-counts")
    totals = postings.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = saved(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0), "term-counts")

    p = chance(F.col("count"), F.col("total"), F.col("vocabulary")).alias("p")
    q = chance(F.col("in_lang"), F.col("lang_total"), F.col("vocabulary")).alias("q")
    known = saved(postings.join(sources, ["lang", "source"]).select("lang", "source", "term", p, q), "term-counts")
    lacking = sources.withColumn("count", F.lit(0).cast("long")).select("lang", "source", F.lit(None).cast("string").alias("term"), p)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = group_distances(known.drop("q").unionAll(lacking)).select(
        "lang", "source", F.lit("pair").alias("part"), F.col("peer").alias("item"), "value").withColumn("rank", F.row_number().over(order))
    typical = known.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionAll(typical)
