"""Corpus operators against brute force and exact round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from actiwave.llm import (
    decontamination, language_id, line_rules, mixing, quality_votes, queries, secrets, simhash, substrings, token_files, token_ledger,
    tokenizer,
)
from actiwave.llm.common import text_blocks
from actiwave.session import fresh_dir

WORDS = "the of and house river stone walks under bright morning letters carry seven old roads home again".split()
SCHEMA = "doc_id long, text string, lang string, source string, row string, content string, fingerprint int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    rows = {i: prose(100 + i, 20 + 7 * i) for i in range(12)}
    rows |= {20: base, 21: base, 22: base.replace("stone", "rock", 1), 23: prose(2, 30) + " " + base[:500], 24: None, 25: "", 26: " \n\t ",
             27: "word", 28: "a b", 29: "ab " * 90, 30: "Über\x85straße\n\né 😀 | # x\n|\n|", 31: prose(3, 6000), 32: base.upper()}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names operators use inside."""
    rows = [(i, text, "en" if i % 3 else None, f"site{i % 2}" if i % 5 else None, "x", "y", 7) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def result(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_brute_force(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert result(simhash.near_duplicates(docs), "fingerprint", "component_id") == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_ball_hashing_connects_all_close_fingerprints(spark, radius):
    draw = random.Random(radius)
    points = {draw.getrandbits(63) for _ in range(6)}
    points |= {p ^ sum(1 << draw.randrange(63) for _ in range(draw.randint(1, 5))) for p in points for _ in range(4)}
    found = simhash.connected_components(simhash.fingerprint_links(spark.createDataFrame([(p,) for p in points], "fingerprint long"), radius))
    groups = {p: p for p in points}
    for _ in points:
        groups = {p: min(groups[q] for q in points if (p ^ q).bit_count() <= radius) for p in points}
    named = {row["node"]: row["component"] for row in found.collect()}
    assert {p: named.get(p, p) for p in points} == groups


def test_repeated_passages_match_brute_force(docs, texts):
    first = {}
    for i, text in texts.items():
        words = words_of(text)
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    expected = {}
    for i, text in texts.items():
        words = words_of(text)
        covered = {k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for k in range(at, at + 50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        expected[i] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    assert sum(n > 0 for _, n, _ in expected.values()) >= 2
    assert result(substrings.repeated_passages(docs), "n_words", "n_removed", "kept_sha256") == expected


def test_secrets_are_found_and_prose_is_not(spark):
    draw = random.Random(5)  # all credentials here are made up for the test
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    tokens = ["".join(draw.choice(base64) for _ in range(40)) for _ in range(20)]
    rows = [(i, f"é key {token} end") for i, token in enumerate(tokens)]
    rows += [(100, "Api_Key: 'abcdef' token=abc AKIA" + "Q7" * 8), (101, "0123456789abcdef" * 2), (102, None), (103, ""),
             (104, "internationalisation_of_the_documentation_2024_final_version " * 20)]
    found = {row["doc_id"]: row for row in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum((6, 46) in [(s["start"], s["end"]) for s in found[i]["random"]] for i in range(20)) >= 17
    assert [tuple(s) for s in found[100]["known"]] == [(0, 0, 16), (28, 1, 48)]
    assert [tuple(s) for s in found[101]["known"]] == [(0, 2, 32)]
    assert not any(found[i]["known"] or found[i]["random"] for i in (102, 103, 104))


def test_assigned_values_and_keys_of_letters_are_tested(spark):
    draw = random.Random(6)  # all credentials here are made up for the test
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    rows = [(i, "AWS_SECRET_ACCESS_KEY=" + "".join(draw.choice(letters + "0123456789+/") for _ in range(40))) for i in range(20)]
    rows += [(100 + i, "see " + "".join(draw.choice(letters) for _ in range(40)) + "== there") for i in range(20)]
    rows += [(200, "INTERNATIONALISATION RESPONSIBILITIES internationalisation getElementsByTagNameList NAME_OF_THE_SETTING=internationalisation " * 5)]
    found = result(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")), "random")
    spans = {i: [(s["start"], s["end"]) for s in random_ones] for i, (random_ones,) in found.items()}
    assert sum(spans[i] == [(22, 62)] for i in range(20)) >= 17
    assert sum(spans[100 + i] == [(4, 46)] for i in range(20)) >= 17
    assert spans[200] == []


def test_quality_measures_match_brute_force(docs, texts):
    expected = {}
    for i, text in texts.items():
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        counts = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if counts[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert result(line_rules.quality_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected


def test_boilerplate_depletes_a_document_but_copies_do_not(spark):
    line = "Home Products About Contact Press Careers Help Terms Privacy Cookies Imprint"
    rows = [(i, " ".join("item" + chr(97 + i % 26) * (1 + i // 26) + chr(97 + k % 26) * (1 + k // 26) for k in range(60)) + f"\n{line}", "a") for i in range(60)]
    rows += [(100, f"{line}\n{line.upper()}", "a"), (101, f"{line}\n{line.upper()}", "b")]
    rows += [(200 + i, prose(7, 40) + "\n" + prose(8, 40), "a") for i in range(60)]
    kept = result(line_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), line_rules.Limits(max_documents=5)), "kept")
    assert [i for i, (k,) in kept.items() if not k] == [100]


def test_boilerplate_is_found_among_thousands_of_long_documents(spark):
    line = "Home Products About Contact Press Careers Help Terms Privacy Cookies Imprint"
    rows = [(i, prose(1000 + i, 300) + f"\n{line}", "a") for i in range(3000)] + [(5000, f"{line}\n{line.upper()}", "a")]
    kept = result(line_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert [i for i, (k,) in kept.items() if not k] == [5000]


@pytest.mark.parametrize("own_words", [20, 120])
def test_boilerplate_is_found_on_every_host_but_not_in_near_copies(spark, own_words):
    rows = []
    for host in range(6):
        lines = [prose(900 + 20 * host + k, 18) for k in range(10)]
        rows += [(1000 * host + i, prose(20_000 + 1000 * host + i, own_words) + "\n" + "\n".join(lines), f"host{host}") for i in range(200)]
    lines = [prose(700 + k, 18) for k in range(12)]
    for i in range(600):
        edited, draw = list(lines), random.Random(i)
        for k in draw.sample(range(12), 2):
            words = edited[k].split()
            words[draw.randrange(18)] = f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}"
            edited[k] = " ".join(words)
        rows.append((50_000 + i, "\n".join(edited), "copies"))
    found = result(line_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "n_boilerplate_words", "kept")
    assert {found[i] for i in found if i < 50_000} == {(180, own_words > 90)}
    assert {found[i] for i in found if i >= 50_000} == {(0, True)}


def test_boilerplate_lines_are_removed_from_texts(spark):
    line = "Home Products About Contact Press Careers Help Terms Privacy Cookies Imprint"
    rows = [(i if i else None, f"{prose(3000 + i, 80)}\n\n{line} {i}\n {prose(6000 + i, 80)}\n", "a", i) for i in range(150)]
    rows += [(500, f"{prose(1, 40)}\n{line}", "b", 500), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    expected = sorted((row, text.replace(f"{line} {row}\n", "")) for _, text, _, row in rows)
    assert sorted((r["carried"]["row"], r["text"]) for r in line_rules.quality_rules(docs, carry=["row"]).collect()) == expected
    passed_on = corpus_pipeline.quality(spark, docs, "")
    assert passed_on.columns == docs.columns
    assert sorted((r["row"], r["text"]) for r in passed_on.collect()) == expected


def test_encoder_remembers_a_bounded_number_of_words():
    encode = tokenizer.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)).encode
    held = []
    for start in range(0, 600_000, 50_000):
        encode([" ".join(f"{n:x}" for n in range(start, start + 50_000)).encode()])
        known = tokenizer.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
        held.append(len(known.known) + len(known.older))
    assert max(held) <= 450_000


def test_texts_share_the_look_up_of_words():
    texts = pa.RecordBatch.from_pydict({"text": [b"one word and more " * 5000] * 30})
    assert len(list(text_blocks([texts], "text", token_files.ENCODED_BYTES))) == 1


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    path, at, expected = fresh_dir(spark, "test-tokens"), 0, {}
    for i in sorted(texts):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        expected[i] = (at, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        at += len(ids)
    token_files.write_tokens(docs, path, carry=("lang", "row"))
    tokens = token_files.read_tokens(spark, path)
    assert {"lang", "row"} <= set(tokens.columns)
    assert result(token_files.token_checksums(tokens), "start", "n_tokens", "ids_crc32") == expected


def test_ledger_follows_inserts_deletes_revisions_and_retries(spark, docs):
    counts = token_ledger.token_counts(docs)
    ledger = token_ledger.TokenLedger(spark, fresh_dir(spark, "test-ledger"))
    ledger.commit("load", inserted=counts)
    ledger.commit("load", inserted=counts)
    ledger.commit("drop", deleted=counts.where("doc_id < 10"))
    some = counts.where("doc_id = 31")
    ledger.commit("revise", revised=(some, some.withColumn("tokens", F.lit(5).cast("long"))))
    left = counts.where("doc_id >= 10").withColumn("tokens", F.when(F.col("doc_id") == 31, 5).otherwise(F.col("tokens")))
    expected = left.groupBy("source", "lang", "tokenizer").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert sorted(map(str, ledger.totals().collect())) == sorted(map(str, expected.collect()))


def test_benchmark_items_are_found_with_edits(spark):
    items = [(1, prose(50, 40)), (2, prose(51, 30)), (3, "Yes"), (4, None), (5, ""), (6, "How many stones are there")]
    edited = items[0][1].replace("stone", "stones", 1).replace("the", "teh", 1)
    rows = [(1, f"{prose(60, 50)} {edited.upper()}\n{prose(61, 50)}"), (2, items[1][1].replace(" ", "\n ")), (3, "yes"), (4, "yes and no"),
            (5, items[0][1][:80]), (6, None), (7, ""), (8, f"{prose(62, 9)} How many stones are there?! {prose(63, 9)}"), (9, "somehow many stones are theres")]
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == {(1, 1), (2, 2), (3, 3), (8, 6)}


def test_bit_parallel_distance_matches_dynamic_programming():
    draw = random.Random(3)
    for _ in range(200):
        pattern, text = ("".join(draw.choice("abc") for _ in range(draw.randint(low, 20))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        masks = {c: sum(1 << i for i, x in enumerate(pattern) if x == c) for c in set(pattern)}
        assert decontamination.best_match(masks, len(pattern), text) == (min(row), row.index(min(row)))


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("web", "en", "a", 10), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("book", "en", "d", 1000)],
                                   "domain string, lang string, source string, tokens long")
    budgets = {row["source"]: row["budget"] for row in mixing.leaf_budgets(leaves, 400, 1).collect()}
    assert budgets == {"a": 10, "b": 90, "c": 100, "d": 200}
    budgets = {row["source"]: row["budget"] for row in mixing.leaf_budgets(leaves, 400, 1, {("web",): 3.0, ("web", "en", "a"): 0.0}).collect()}
    assert budgets == {"a": 0, "b": 150, "c": 150, "d": 100}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "web", "en", "small" if i % 10 == 0 else "large", 10) for i in range(1000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, tokens long"), epochs=3)
    sums = {row["source"]: row["used"] for row in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("tokens")).alias("used")).collect()}
    assert sums == {"small": 3000, "large": 7000}
    assert mixed.count() == 1000


def test_languages_and_odd_texts(spark):
    other = "der die und haus fluss stein geht unter heller morgen briefe tragen sieben alte wege heim wieder".split()
    rows = [(i, prose(i, 40) if i % 2 else " ".join(random.Random(i).choices(other, k=40)), "en" if i % 2 else "de") for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(known)
    odd = spark.createDataFrame([(100, None), (101, "12 | 3"), (104, "½ ² ①"), (102, "The old house"), (103, "Der alte Stein " * 500)], "doc_id long, text string")
    assert result(language_id.identify_languages(odd, model), "lang_pred") == {100: ("und",), 101: ("und",), 104: ("und",), 102: ("en",), 103: ("de",)}
    nothing = language_id.fit_languages(known.limit(0))
    assert set(result(language_id.identify_languages(odd, nothing), "lang_pred", "score").values()) == {("und", 0.0)}


def test_language_scores_sum_over_all_segmentations():
    chances = {"▁th": 0.2, "▁t": 0.1, "h": 0.1, "e": 0.3, "he": 0.2, "▁": 0.05, "t": 0.05}
    model = language_id.LanguageModel({"x": chances, "y": {"▁": 0.5, "t": 0.1, "h": 0.2, "e": 0.1}})

    def ways(text, own):
        return sum(own.get(text[:n], language_id.RARE if n == 1 else 0.0) * ways(text[n:], own) for n in range(1, len(text) + 1)) if text else 1.0

    for word in ("the", "het", "ttte"):
        assert model.reached("▁" + word) == pytest.approx([ways("▁" + word, own) for own in (chances, {"▁": 0.5, "t": 0.1, "h": 0.2, "e": 0.1})])


def test_languages_are_learned_from_all_of_a_long_word(spark):
    rows = [(i, "ab" * 16 + ("xy" if i % 2 else "vw") * 30, "x" if i % 2 else "v") for i in range(20)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [lang for lang, _ in model.predict(["xyxy", "vwvw"])] == ["x", "v"]


def test_numbers_are_tested_against_written_numbers():
    draw = random.Random(4)  # made-up numbers
    drawn = ["".join(draw.choice("0123456789") for _ in range(200)) for _ in range(10)]
    assert sum(secrets.surprise(x) > 5 for x in drawn) >= 8
    assert not any(secrets.surprise(x) for x in ("2024000000000000", "1000000000000000000", "1111111111111111"))


def test_quality_votes_on_held_out_folds(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = queries.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    right = {label: [row["predicted"] == label for row in scored if row["quality"] == label] for label in (0, 1)}
    assert min(sum(x) / len(x) for x in right.values()) >= 0.9
    nobody = quality_votes.fit_voters(spark.createDataFrame([], "doc_id long, text string, quality int"))
    assert quality_votes.score_quality(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"), nobody).count() == 2


def test_empty_table_and_repeated_rows(spark, docs):
    empty = docs.limit(0)
    twice = docs.where("doc_id in (20, 24)").unionAll(docs.where("doc_id in (20, 24)"))
    for operator in (simhash.near_duplicates, substrings.repeated_passages, secrets.find_secrets, line_rules.quality_rules, token_ledger.token_counts,
                     lambda d: mixing.mix(queries.with_tree(d))):
        assert operator(empty).count() == 0
        assert operator(twice).count() == 4


def test_pipeline_stages_keep_columns_and_drop_copies(spark, docs):
    kept = corpus_pipeline.near_duplicates(spark, docs.unionAll(docs.where("doc_id = 31")), "")
    ids = [row["doc_id"] for row in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {20, 31} <= set(ids) and 21 not in ids
    nameless = spark.createDataFrame([(None, prose(1, 90)), (None, prose(2, 90)), (None, None)], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("a")})
    assert corpus_pipeline.near_duplicates(spark, nameless, "").count() == 3
    assert corpus_pipeline.quality(spark, nameless, "").count() == 2
