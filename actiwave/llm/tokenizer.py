"""Token ids of whole texts, with the words of word-wise vocabularies encoded once."""

from __future__ import annotations

import json
import operator
import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Words whose ids a worker remembers.  Half as many new ones push out those that weren't met again meanwhile.
REMEMBERED = 300_000
#: Longer words aren't remembered.
LONG_WORD = 48
TOGETHER = 4096
#: Marks that count by themselves behind a word; a run of them is one unit.
PUNCTUATION = b",.;:!?|#$&%*"


def default_folder() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Encodes texts with a ``tokenizers`` vocabulary file, without special tokens of its own.

    Some vocabularies drop white space and capitals and mark the end of each word.  The ids
    of a text are then those of its words in a row, so each distinct word is
    encoded once and looked up afterwards.  All other vocabularies encode
    every text whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        suffix = spec["model"].get("end_of_word_suffix")
        blank, capital, small = self._ids([b" \n\t", b"The House", b"the house"])
        self.by_word = bool(suffix) and not len(blank) and np.array_equal(capital, small)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        if self.by_word:
            self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
            self.ends[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
            # Lower-case ASCII letters need no normalisation, only their merges.
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = WhitespaceSplit()
            if not np.array_equal(self._ids([b"the house"], self.letters)[0], small):
                self.letters = self.tokenizer

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text; each distinct word is looked up once for all of them."""
        if not self.by_word:
            return self._ids(texts)
        joined = pa.array([text.lower() for text in texts], pa.large_binary()).view(pa.large_string())
        split = pc.ascii_split_whitespace(joined)
        words = split.flatten().dictionary_encode()
        _, starts, data = words.dictionary.buffers()
        data, starts = data.to_pybytes() if data else b"", np.frombuffer(starts, dtype=np.int64)[:len(words.dictionary) + 1].tolist()
        ids = self._words([data[a:b] for a, b in zip(starts, starts[1:])])
        flat, place = np.frombuffer(b"".join(ids), dtype=np.uint32), words.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // flat.itemsize
        lengths = sizes[place]
        ends = np.r_[0, np.cumsum(lengths)]
        all_ids = flat[np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [all_ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words in lower case, from memory where possible."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        found = list(map(known.get, words))
        missed = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for word in map(words.__getitem__, missed):
            ids = older.get(word)
            if ids is None:
                new.append(word)
            else:
                known[word] = ids
        self._learn(new)
        for i in missed:
            found[i] = known[words[i]]
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return found

    def _ids(self, texts: list[bytes], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        encoded = (tokenizer or self.tokenizer).encode_batch_fast([text.decode(errors="replace") for text in texts], add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in encoded]

    def _learn(self, words: list[bytes]) -> None:
        """Look up new words.

        Words of letters are encoded many at a time, for each has one end
        mark, and so has a run of punctuation marks behind a word.
        """
        known, whole = self.known, []
        alone, parted, stems, tails = [], [], [], []
        for word in words:
            if word.isalpha():
                alone.append(word)
                continue
            stem = word.rstrip(PUNCTUATION)
            if stem.isalpha() or not stem or (not stem.isascii() and _letters_only(stem)):
                parted.append(word)
                stems.append(stem)
                tails.append(word[len(stem):])
            else:
                whole.append(word)
        known[b""] = b""
        units = [x for x in {*alone, *stems, *tails} if x not in known]
        plain, other = [x for x in units if x.isalpha()], [x for x in units if not x.isalpha()]
        for some, tokenizer in ((plain, self.letters), (other, self.tokenizer)):
            for at in range(0, len(some), TOGETHER):
                whole += self._learn_units(some[at:at + TOGETHER], tokenizer)
        known.update(zip(whole, [x.tobytes() for x in self._ids(whole)], strict=True))
        known.update(zip(parted, map(operator.add, map(known.__getitem__, stems), map(known.__getitem__, tails)), strict=True))

    def _learn_units(self, units: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
        """Encode units that have one end mark each; returns them instead if they turn out not to."""
        joined = self._ids([b" ".join(units)], tokenizer)[0]
        cuts = ((np.flatnonzero(self.ends[joined]) + 1) * joined.itemsize).tolist()
        if len(cuts) != len(units):
            return units
        data = joined.tobytes()
        self.known.update(zip(units, [data[a:b] for a, b in zip([0, *cuts], cuts)], strict=True))
        return []


def _letters_only(word: bytes) -> bool:
    """Whether a word is a single run of letters also after composition and lower-casing."""
    try:
        text = word.decode()
    except UnicodeDecodeError:
        return False
    return text.isalpha() and unicodedata.normalize("NFC", text).lower().isalpha()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)
