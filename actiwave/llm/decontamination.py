"""Benchmark items that documents contain, with a bounded number of edits."""

from __future__ import annotations

from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import saved, utf8

#: One edit is allowed for so many characters of an item; pieces are about as long.
CHARS_PER_EDIT = 16
#: Shorter items may have no edits.
SHORTEST_EDITED = 2 * CHARS_PER_EDIT
#: Still shorter ones, such as a single word, aren't evidence inside a text; they count if they are all of it.
SHORTEST_INSIDE = CHARS_PER_EDIT
#: Characters of items that go to every task at once; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    """Lower case, with any white space as one space."""
    return " ".join(text.lower().split())


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The smallest edit distance of a pattern to any part of a text, and where the first such part ends (Myers' bit vectors)."""
    ones = (1 << length) - 1
    last = 1 << (length - 1)
    up, down, score = ones, 0, length
    best, end = length, 0
    for i, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise = down | (~(diagonal | up) & ones)
        fall = up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & ones, (fall << 1) & ones
        up, down = fall | (~(diagonal | rise) & ones), rise & diagonal
        if score < best:
            best, end = score, i
    return best, end


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a part of a text begins and ends where words do."""
    return not (text[start - 1:start].isalnum() and text[start].isalnum()) and not (text[end - 1].isalnum() and text[end:end + 1].isalnum())


class Items:
    """Benchmark items, cut into one piece more than they may have edits, so that one piece of a match is unchanged."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items, self.whole = [], {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalised(text)
            if len(text) < SHORTEST_INSIDE:
                if text:
                    self.whole.setdefault(text, []).append(item_id)
                continue
            edits = len(text) // CHARS_PER_EDIT if len(text) >= SHORTEST_EDITED else 0
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, len(text), edits, masks))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[tuple[int | None, int, int]]:
        """Items found in a text, each with its smallest distance and the end of that match in the normalised text."""
        text = normalised(text)
        found = [(item_id, 0, len(text)) for item_id in self.whole.get(text, [])]
        spans: dict[int, list[list[int]]] = {}
        for end, places in self.pieces.iter(text) if self.items else ():
            for item, offset in places:
                _, length, edits, _ = self.items[item]
                start = end + 1 - offset
                if not edits and not _stands_alone(text, start, end + 1):
                    continue
                span = [max(0, start - edits), start + length + edits]
                known = spans.setdefault(item, [])
                if known and span[0] <= known[-1][1]:
                    known[-1] = [min(known[-1][0], span[0]), max(known[-1][1], span[1])]
                else:
                    known.append(span)
        for item, parts in spans.items():
            item_id, length, edits, masks = self.items[item]
            distance, end = min((d, a + e) for a, b in parts for d, e in [best_match(masks, length, text[a:b])])
            if distance <= edits:
                found.append((item_id, distance, end))
        return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each document and benchmark item that it contains, with up to one edit for ``CHARS_PER_EDIT`` characters.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits) and ``match_end``
    (code points into the document in lower case with single spaces), the best
    and then earliest match of each pair.

    Items under ``SHORTEST_EDITED`` characters must occur unchanged, as whole
    words; those under ``SHORTEST_INSIDE`` must be the whole document.

    The items are the stated query set: every document is searched for them in
    blocks of ``BLOCK_CHARS`` characters, so what a task holds is bounded
    however large the benchmark is.  Null and empty texts and items match
    nothing; a repeated row or item is reported as often as it occurs.  Other
    columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    items = saved(items, "benchmark")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text"))

    def search(block: int) -> DataFrame:
        some = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]

        def run(batches):
            wanted = Items(some)
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for match in wanted.matches(text.as_py().decode(errors="replace"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in rows], pa.int64()) for i in range(4)], names=["doc_id", "item_id", "distance", "match_end"])

        return source.mapInArrow(run, "doc_id long, item_id long, distance long, match_end long")

    return reduce(DataFrame.unionAll, [search(block) for block in range(blocks)])
