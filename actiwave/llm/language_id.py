"""Language of a text by unigram piece models that sum over all segmentations."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import chain
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import text_blocks, utf8
from actiwave.llm.tokenizer import default_folder

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
START = "▁"
#: Documents of each language that a model is fitted on; more labelled text changes little.
FIT_DOCUMENTS = 100
PASSES = 3
#: Probability of a letter that no piece of a language has.
RARE = 1e-7
#: Longer words are scored in parts, so that products stay within a float's range.
LONG_WORD = 32
#: Beginnings of words, and whole words, of which a worker remembers the scores; it starts afresh beyond that.
REMEMBERED, REMEMBERED_WORDS = 700_000, 400_000


def load_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary that are letters, with or without a word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(piece for piece in pieces if piece.removeprefix(START).isalpha())


def parts_of(word: str) -> list[str]:
    """A word's runs of letters, long ones in parts; other characters that words may hold, such as ``²``, aren't letters."""
    runs = [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()
    return [run[at:at + LONG_WORD] for run in runs for at in range(0, len(run), LONG_WORD)]


def fit_pieces(words: Counter, pieces: set[str], longest: int) -> dict[str, float]:
    """Piece probabilities of one language, by expectation maximisation over all segmentations of its words."""
    found: dict[str, list[list[tuple[int, str]]]] = {}
    for word in words:
        text = START + word
        found[word] = [[(end, text[at:end]) for end in range(at + 1, min(at + longest, len(text)) + 1)
                        if text[at:end] in pieces or end == at + 1] for at in range(len(text))]
    chances: dict[str, float] = defaultdict(lambda: 1e-4)
    for _ in range(PASSES):
        counts: dict[str, float] = defaultdict(float)
        for word, n in words.items():
            steps = found[word]
            ahead = [0.0] * len(steps) + [1.0]
            for at in range(len(steps) - 1, -1, -1):
                ahead[at] = sum(chances[piece] * ahead[end] for end, piece in steps[at])
            if not ahead[0]:
                continue
            reached = [n / ahead[0]] + [0.0] * len(steps)
            for at, ways in enumerate(steps):
                if reached[at]:
                    for end, piece in ways:
                        reached[end] += reached[at] * chances[piece]
                        counts[piece] += reached[at] * chances[piece] * ahead[end]
        total = sum(counts.values()) or 1.0
        chances = defaultdict(float, {piece: n / total for piece, n in counts.items() if n / total > RARE})
    return dict(chances)


class LanguageModel:
    """Log-probabilities of words under each language's pieces."""

    def __init__(self, chances: dict[str, dict[str, float]]):
        self.languages = sorted(chances)
        every = {piece for own in chances.values() for piece in own}
        #: The chances of each piece by language; no chances for what only ends a piece.
        self.table: dict[str, list[float]] = {piece[n:]: [] for piece in every for n in range(1, len(piece))}
        self.table |= {piece: [chances[lang].get(piece, RARE if len(piece) == 1 else 0.0) for lang in self.languages] for piece in every}
        self.rare = [RARE] * len(self.languages)
        self.known: dict[str, list[float]] = {"": [1.0] * len(self.languages)}
        self.scores: dict[str, list[float]] = {}

    def reached(self, text: str) -> list[float]:
        """The forward algorithm: the chance of all segmentations of a word's beginning, for each language.

        It is the sum over the last piece, times the chance of what is before
        that.  Beginnings are remembered, since many words share them.
        """
        known = self.known.get(text)
        if known is not None:
            return known
        total = [0.0] * len(self.languages)
        for start in range(len(text) - 1, -1, -1):
            chances = self.table.get(text[start:])
            if chances or start == len(text) - 1:
                total = [a + b * c for a, b, c in zip(total, self.reached(text[:start]), chances or self.rare)]
            if chances is None:
                break
        self.known[text] = total
        return total

    def logs(self, word: str) -> list[float]:
        """The log-chance of a word in each language, and how many parts of letters it has."""
        parts = parts_of(word)
        if len(parts) == 1:
            return [*[log(x) if x else -700.0 for x in self.reached(START + parts[0])], 1]
        chances = [self.reached(START + part) for part in parts]
        return [*(sum(log(x) if x else -700.0 for x in own) for own in zip(*chances)), len(parts)] if parts else [0.0] * (len(self.languages) + 1)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability; each distinct word is scored once for all of them."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        if len(self.known) > REMEMBERED:
            self.known = {"": [1.0] * len(self.languages)}
        if len(self.scores) > REMEMBERED_WORDS:
            self.scores = {}
        words = [WORD.findall(text.lower()) for text in texts]
        number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        for word in number.keys() - self.scores.keys():
            self.scores[word] = self.logs(word)
        table = np.array(list(map(self.scores.__getitem__, number))).reshape(len(number), len(self.languages) + 1)
        found = []
        for own in words:
            *totals, letters = table[np.fromiter(map(number.__getitem__, own), dtype=np.int64, count=len(own))].sum(axis=0).tolist()
            best = max(totals)
            found.append((self.languages[totals.index(best)], 1.0 / sum(exp(max(x - best, -700.0)) for x in totals)) if letters else (UNKNOWN, 0.0))
        return found


def fit_languages(labelled: DataFrame, vocabulary: str | None = None, fit_documents: int = FIT_DOCUMENTS, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``fit_documents`` whole documents of each language, chosen by a hash of their id.

    Rows without a text or language teach nothing.  Languages without any
    words in their sample aren't learned.
    """
    pieces = load_pieces(vocabulary or os.path.join(default_folder(), VOCABULARY))
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_documents / n))])
    sample = rows.where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 < F.element_at(shares, F.col("lang")))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")).groupBy("lang", "word").count()
    counts: dict[str, Counter] = {}
    for row in words.collect():
        own = counts.setdefault(row["lang"], Counter())
        for part in parts_of(row["word"]):
            own[part] += row["count"]
    known, longest = set(pieces), max(map(len, pieces))
    return LanguageModel({lang: fit_pieces(counts[lang], known, longest) for lang in counts})


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) of every document.

    Whole texts are scored.  A null text or one without a letter is ``und``
    with score 0; so is every text if no language was learned.  A repeated row
    is returned as often as it occurs.  Other columns are ignored.
    """

    def run(batches):
        for part in text_blocks(batches, "text"):
            found = model.predict([text.as_py().decode(errors="replace") for text in part["text"]])
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")
