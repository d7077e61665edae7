"""Audits of sources and filters, and near-duplicate vectors, against brute force on small made-up rows with odd ones among them."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from actiwave.llm import filter_audit, source_divergence, vector_duplicates

WORDS = "the of and house river stone walks under bright Morning letters carry seven old roads home again Straße".split()
DOCS = "doc_id long, text string, lang string, source string, part string, count int, failed string"


def made_up_documents():
    draw = random.Random(1)
    rows = []
    for i in range(160):
        some = draw.sample(WORDS, draw.randint(2, 18))
        text = draw.choice([" ", "  ", "\n", " | "]).join(draw.choice(some) for _ in range(draw.choice([0, 1, 150, 199, 200, 201, 260])))
        rows.append((i, text, draw.choice(["en", "en", "de", "", None]), draw.choice(["a", "a", "b", "é", None, ""])))
    rows += [(200 + i, rows[i % 7][1], "en", "a") for i in range(40)]
    rows += [(300, None, "en", "a"), (301, "", "xx", "only"), (302, "UPPER " * 300, "en", "b"), (-5, rows[3][1], "fr", "late"), rows[5], rows[5],
             (None, rows[9][1], "en", "a"), (None, rows[9][1], "en", "a"), (400, "a long text " * 20_000, "de", "a")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in made_up_documents()], DOCS).repartition(5)


def test_source_divergence_matches_brute_force(docs):
    counts, in_documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source in made_up_documents():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or ""][source or ""].update(words)
        in_documents[lang or ""].update(set(words))
    expected = []
    for lang, sources in counts.items():
        terms = [term for term, n in in_documents[lang].items() if n >= 10]

        def chances(count):
            total = sum(count[term] for term in terms)
            return [1 + 10 ** 9 * (count[term] + 2) // (total + 2 * len(terms)) for term in terms]

        def distances(p, q):
            return [(a - b) ** 2 // (a + b) for a, b in zip(p, q)]

        own, whole = {s: chances(c) for s, c in sources.items()}, chances(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(distances(own[s], own[t])), t.encode()) for t in sources if t != s)
            typical = sorted((-d, term.encode()) for term, p, q, d in zip(terms, own[s], whole, distances(own[s], whole)) if sources[s][term] and p > q)[:10]
            expected += [(lang, s, part, item.decode(), -value, rank) for part, rows in (("pair", pairs), ("term", typical))
                         for rank, (value, item) in enumerate(rows, 1)]
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == sorted(expected)
    assert {row[3] for row in expected if row[2] == "term"}


def test_divergence_doesnt_depend_on_slices_or_held_terms(docs, monkeypatch):
    whole = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    monkeypatch.setattr(source_divergence, "SLICE", 7)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == whole


def test_filter_interactions_match_every_order_applied_in_turn(spark, docs):
    rows = made_up_documents()
    labels = [(i, int(i % 3 == 0), int(i % 4 == 0), "z") for i in range(0, 310, 2)] + [(6, None, None, "z"), (None, 1, 1, "z")]
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic, _ in labels[:-2]}
    judged = []
    for i, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in rows)}
        judged.append((source or "", {c for c in fails if fails[c]}, *marks.get(i, (False, False))))
    expected, shapley = {}, Counter()
    for part in {row[0] for row in judged}:
        own = [row[1:] for row in judged if row[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                here = [row for row in own if letter in row[0] and not row[0] & set(order[:step - 1])]
                kept = sum(not row[0] & set(order[:step]) for row in own)
                expected[part, order, step] = (kept, len(here), sum(letter in row[0] for row in own) - len(here), sum(row[0] == {letter} for row in own),
                                               sum(row[1] for row in here), sum(row[2] for row in here))
                shapley[part, letter] += len(here)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string")
    found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.filter_interactions(docs, table).collect()}
    assert found == {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}
    assert any(values[4] for values in expected.values()) and any(values[5] for values in expected.values())


def test_positional_counts_match_single_bits():
    draw = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 10, 1001):
        words = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [sum(int(w) >> bit & 1 for w in words) for bit in range(32)]


def made_up_vectors():
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    rows = []
    for i in range(500):
        noise = draw.standard_normal(16) * draw.choice([0.0, 0.05, 0.12])
        rows.append((1000 - i, (centres[int(draw.integers(40)) if i % 3 else 0] + noise).tolist(), int(i % 2)))
    rows += [(2000, [0.0] * 16, 0), (2001, None, 0), (2002, [float("nan")] + [1.0] * 15, 0), (2003, [None] + [1.0] * 15, 0), (2004, [], 0),
             (2005, rows[0][1], None), (2006, rows[0][1], None), (2007, [3.0 * x for x in rows[0][1]], 0), (2008, rows[0][1][:15], 0), (2009, [1e300] * 16, 1),
             (2010, [1e-300] * 16, 1), rows[1]]
    return rows


def test_vector_groups_match_brute_force(spark, monkeypatch):
    rows = made_up_vectors()
    usable = [(k, i, label, np.array(v) / np.max(np.abs(v))) for k, (i, v, label) in enumerate(rows)
              if label is not None and v and None not in v and np.all(np.isfinite(v)) and np.any(v)]
    linked = defaultdict(list)
    for k, _, label, v in usable:
        for m, _, other, w in usable:
            if k != m and label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                linked[k].append(m)
    group = {k: row[0] for k, row in enumerate(rows)}
    for _ in rows:
        group = {k: min(group[k], *[group[m] for m in linked[k]], group[k]) for k in group}
    expected = sorted((row[0], len(linked[k]), group[k], row[0] == group[k]) for k, row in enumerate(rows))
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, label int, node int, space string")
    assert sorted(map(tuple, vector_duplicates.near_duplicate_vectors(table).collect())) == expected
    monkeypatch.setattr(vector_duplicates.link_counts, "__defaults__", (20,))
    assert sorted(map(tuple, vector_duplicates.near_duplicate_vectors(table.repartition(3)).collect())) == expected
    assert max(n for _, n, _, _ in expected) > 40


def test_audits_of_empty_tables(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    assert filter_audit.filter_interactions(docs, labels).where("good_lost != 0").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_duplicates.near_duplicate_vectors(vectors).count() == 0
