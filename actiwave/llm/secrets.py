"""Credentials in texts: known forms, and strings that pass a battery of randomness tests."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import map_rows, saved, utf8

#: Known forms in the order in which they are listed: a pattern, and the group and length that make a match count.
KNOWN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
KINDS = [kind for kind, *_ in KNOWN] + ["random"]
SHORTEST = 16
#: An equals sign belongs to a string only as padding at its end, so that in NAME=value the value stands by itself.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?" % SHORTEST)
#: Encodings by size; a string is tested for the first one that has all its characters.
ENCODINGS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_",
)
#: Letters in English text, per thousand, from a to z.
LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
#: Shares of lower case, capitals, digits and the rest in the strings that people write.
WRITTEN = (0.85, 0.08, 0.05, 0.02)
#: Share of zeros in the long numbers that people write; the other digits share the rest.
ZEROS = 0.3
#: A string counts as random if no test of the battery rejects that at this level, shared out over the tests.
BATTERY_LEVEL = 0.01
#: False discoveries are controlled within each band of lengths; these are the bands' lower ends.
BANDS = (16, 24, 32, 48, 96)
MOST_DIGITS = 60


def _written_logs() -> dict[str, float]:
    lower, upper, digit, rest = WRITTEN
    logs = {chr(97 + i): math.log(lower * n / sum(LETTERS)) for i, n in enumerate(LETTERS)}
    logs |= {chr(65 + i): math.log(upper * n / sum(LETTERS)) for i, n in enumerate(LETTERS)}
    return logs | {c: math.log(digit / 10) for c in "0123456789"} | {c: math.log(rest / 5) for c in "+/_=-"}


_LOGS = _written_logs()
_NUMBER_LOGS = {c: math.log(ZEROS if c == "0" else (1 - ZEROS) / 9) for c in "0123456789"}


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def looks_random(codes: np.ndarray, size: int) -> bool:
    """Whether uniformity, runs and serial correlation all allow that these symbols are drawn at random."""
    n = len(codes)
    counts = np.bincount(codes, minlength=size)
    chi = size / n * float((counts.astype(float) ** 2).sum()) - n
    uniform = _upper_tail((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    high = codes >= size // 2
    a = int(high.sum())
    b = n - a
    if not a or not b:
        return False
    mean = 1 + 2 * a * b / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * _upper_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    x = codes - codes.mean()
    serial = 2 * _upper_tail(abs(float((x[1:] * x[:-1]).sum() / (x * x).sum()) + 1 / n) * math.sqrt(n))
    return min(uniform, runs, serial) >= BATTERY_LEVEL / 3


def surprise(string: str) -> int:
    """How many powers of ten below 1 the chance is that written text looks this random; 0 if a test speaks against it.

    The likelihood ratio of random to written characters exceeds t with a
    chance of at most 1/t if the string was written, so its inverse is a valid
    p-value at any length: short strings can't reach a small one.  A word all
    in capitals is compared with written text in capitals, and digits alone
    with written numbers, from which only very long ones can be told.
    """
    bare = string.rstrip("=")
    alphabet = next((x for x in ENCODINGS if not set(bare) - set(x)), None)
    if alphabet is None or len(bare) < SHORTEST:
        return 0
    written = bare.lower() if bare.isalpha() and bare.isupper() else bare
    ratio = -len(bare) * math.log(len(alphabet)) - sum(map((_NUMBER_LOGS if bare.isdigit() else _LOGS).__getitem__, written))
    digits = min(int(ratio / math.log(10)), MOST_DIGITS)
    if digits < 1 or not looks_random(np.array([alphabet.index(c) for c in bare]), len(alphabet)):
        return 0
    return digits


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, kind, end) of known forms, and (start, end, surprise) of all other long strings."""
    known = [(m.start(), kind, m.end()) for kind, (_, pattern, group, least) in enumerate(KNOWN)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known.sort()
    tested, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if at == len(known) or known[at][0] >= m.end():
            tested.append((m.start(), m.end(), surprise(m.group())))
    return known, tested


def find_secrets(docs: DataFrame, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's credentials as ``known`` and ``random`` arrays of (start, kind, end), in code points.

    Known forms are assignments to names like ``password``, access keys, and
    long hexadecimal strings.  Any other string of ``SHORTEST`` or more
    encoding characters is tested for randomness.  Over the whole corpus, and
    within each band of lengths, the Benjamini-Hochberg rule then keeps as
    many as possible with at most ``false_share`` expected to be written text.
    Only a histogram of p-values, at most ``MOST_DIGITS`` + 1 rows a band,
    goes to the driver for that.

    Null and empty texts have none.  A repeated row is returned as often as it
    occurs.  Other columns are ignored.
    """
    span = "array<struct<start:long,kind:int,end:long>>"
    arrow_span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def make():
        def row_of(row: dict) -> dict:
            known, tested = scan(row["text"].decode(errors="replace"))
            by_band: dict[int, int] = {}
            for start, end, _ in tested:
                band = sum(end - start >= least for least in BANDS)
                by_band[band] = by_band.get(band, 0) + 1
            return {"doc_id": row["doc_id"], "known": [{"start": a, "kind": k, "end": b} for a, k, b in known],
                    "odd": [{"start": a, "kind": p, "end": b} for a, b, p in tested if p],
                    "n_tested": [by_band.get(band + 1, 0) for band in range(len(BANDS))]}
        return row_of

    found = saved(map_rows(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")), make,
        f"doc_id long, known {span}, odd {span}, n_tested array<long>",
        pa.schema([("doc_id", pa.int64()), ("known", arrow_span), ("odd", arrow_span), ("n_tested", pa.list_(pa.int64()))])), "secrets")
    tested = found.agg(*[F.sum(F.get("n_tested", F.lit(i))) for i in range(len(BANDS))]).first()

    def band_of(length):
        return sum(((length >= least).cast("int") for least in BANDS), F.lit(0))

    histogram = found.select(F.explode("odd").alias("s")).groupBy(
        band_of(F.col("s.end") - F.col("s.start")).alias("band"), F.col("s.kind").alias("digits")).count().collect()
    least = {}
    for band in range(1, len(BANDS) + 1):
        counts = {row["digits"]: row["count"] for row in histogram if row["band"] == band}
        enough = [p for p in counts if tested[band - 1] * 10.0 ** -p <= false_share * sum(n for q, n in counts.items() if q >= p)]
        least[band] = min(enough, default=MOST_DIGITS + 1)

    def chosen(s):
        return s["kind"] >= F.get(F.array(*[F.lit(least[band]) for band in sorted(least)]), band_of(s["end"] - s["start"]) - 1)

    random = F.transform(F.filter("odd", chosen), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KNOWN)).alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "known", random.alias("random"))
