"""Secrets in texts: known forms, and strings that pass randomness tests.

Known forms are assignments to secret-like names, access-key ids and long
hexadecimal runs. Beside them, every other run of 20 or more key characters is
tested: the smallest alphabet that holds it gives its encoding, and three tests
ask whether it could be a uniform random string of that encoding (chi-squared
for the symbol counts, runs about the middle of the alphabet, correlation of
neighbours). A string that none of them rejects is a candidate. Its evidence is
how much likelier it is as a random string than as an ordinary one, judged by
which characters follow each other in the corpus's ordinary strings of the same
encoding: words and paths have few digits and seldom change case. Candidates are
kept while, for each encoding and length class of the whole corpus, the expected
share of false ones stays below ``false_share`` (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows
from streamlens.session import LineageCutter

KINDS = ("assign", "access", "hex", "random")
_NAMES = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Alphabets in the order of their values, the smallest first.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_ALPHABETS = list(ENCODINGS.values())
_CHARACTERS = _DIGITS + _UPPER + _LOWER + "+/-_"
_CODE = np.zeros(128, dtype=np.int64)
_CODE[[ord(c) for c in _CHARACTERS]] = np.arange(len(_CHARACTERS))
# Letters of English text per 1000, a to z: where the corpus has few ordinary
# strings, they stand in for it, and characters mostly keep to their kind.
_LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
_SAME_KIND = 0.9
# How many pairs that assumption counts for: a number, and a share of the
# candidates' pairs, above the share of random strings that the tests reject.
_ASSUMED, _ASSUMED_SHARE = 20, 0.05
# A test rejects randomness below this probability.
REJECT = 0.001
# Length classes end before these lengths; the last one is open.
CLASSES = (24, 32, 48, 64, 128)
_BINS_PER_TEN = 8


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the known forms, by start and kind."""
    found = []
    if _NAMES.search(text):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str) -> tuple[int, float]:
    """(encoding, probability) of a string: the number of its encoding, and the
    smallest p-value of the three randomness tests times three. A string of
    digits alone, or of no known encoding, has encoding -1."""
    string = string.rstrip("=")
    used = set(string)
    encoding = next((n for n, a in enumerate(_ALPHABETS) if used <= set(a)), -1)
    if encoding < 0 or len(string) < 8 or used <= set(_DIGITS):
        return -1, 0.0
    letters = _ALPHABETS[encoding]
    size, k = len(string), len(letters)
    value = np.array([letters.index(c) for c in string])
    chi = float((np.bincount(value, minlength=k) ** 2).sum()) * k / size - size
    free = k - 1
    cube = 2 / (9 * free)
    even = 0.5 * math.erfc(((max(chi, 0) / free) ** (1 / 3) - 1 + cube) / math.sqrt(2 * cube))
    high = value >= k / 2
    above = int(high.sum())
    below = size - above
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * above * below / size
    spread = (mean - 1) * (mean - 2) / (size - 1)
    order = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    centred = value - value.mean()
    power = float((centred ** 2).sum())
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum()) / power * math.sqrt(size)) if power else 0.0
    return encoding, min(1.0, 3 * min(even, order, serial))


def random_strings(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, float, str]]:
    """(start, end, encoding, probability, string) of key-like runs that no
    known secret overlaps."""
    for m in _KEY.finditer(text):
        if not any(a < m.end() and m.start() < b for _, a, b in known):
            yield m.start(), m.end(), *randomness(m.group()), m.group()


def _codes(string: str) -> np.ndarray:
    return _CODE[np.frombuffer(string.rstrip("=").encode("ascii"), np.uint8)]


def _assumed(letters: str) -> np.ndarray:
    """Chance of each character after each other one in ordinary strings of an
    alphabet, before any are seen."""
    kind = np.array([0] * 10 + [1] * 26 + [2] * 26 + [3] * 4)
    often = np.array([1.0] * 10 + [*_LETTERS] * 2 + [1.0] * 4) * np.isin([*_CHARACTERS], [*letters])
    sums = np.bincount(kind, often)
    within = often / np.where(sums > 0, sums, 1)[kind]
    others = max(np.count_nonzero(sums) - 1, 1)
    return np.where(kind[:, None] == kind, _SAME_KIND, (1 - _SAME_KIND) / others) * within


def pair_evidence(scanned: DataFrame) -> np.ndarray:
    """By encoding, character and next character: log10 of how much likelier
    the next one is in a random string than in the corpus's ordinary ones,
    those that a test rejects. Only the counts of pairs leave the tasks, a
    table whose size does not depend on the corpus."""
    shape = (2, len(_ALPHABETS), len(_CHARACTERS), len(_CHARACTERS))

    def count(batches):
        pairs = np.zeros(shape, dtype=np.int64)
        for (tested,) in rows(batches, "tested"):
            for t in tested:
                if t["encoding"] >= 0:
                    x = _codes(t["string"])
                    np.add.at(pairs[int(t["probability"] >= REJECT), t["encoding"]], (x[:-1], x[1:]), 1)
        seen = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array(seen), pa.array(pairs.ravel()[seen])], names=["pair", "times"])

    total = np.zeros(shape, dtype=np.int64)
    for pair, times in scanned.select("tested").mapInArrow(count, "pair long, times long").groupBy("pair").sum("times").collect():
        total.flat[pair] = times
    out = np.zeros(shape[1:])
    for n, letters in enumerate(_ALPHABETS):
        ordinary, candidates = total[0, n], total[1, n].sum(axis=1, keepdims=True)
        weight = _ASSUMED + _ASSUMED_SHARE * candidates
        chance = (ordinary + weight * _assumed(letters)) / (ordinary.sum(axis=1, keepdims=True) + weight)
        out[n] = -np.log10(np.where(chance > 0, chance, 1) * len(letters))
    return out


def evidence(string: str, encoding: int, pairs: np.ndarray) -> float:
    x = _codes(string)
    return float(pairs[encoding, x[:-1], x[1:]].sum())


def length_class(size: int) -> int:
    return sum(size >= c for c in CLASSES)


def evidence_needed(scanned: DataFrame, pairs: np.ndarray, false_share: float = 0.01) -> dict[tuple[int, int], float]:
    """Per encoding and length class, the evidence from which candidates are
    kept. Uses the counts of all tested strings by both and by evidence, a
    table whose size does not depend on the corpus."""
    schema = pa.schema([("encoding", pa.int32()), ("class", pa.int32()), ("bin", pa.int32())])

    def judge(batches):
        def bins():
            for (tested,) in rows(batches, "tested"):
                for t in tested:
                    if t["encoding"] >= 0:
                        found = evidence(t["string"], t["encoding"], pairs) if t["probability"] >= REJECT else -1
                        yield (t["encoding"], length_class(len(t["string"])),
                               max(math.floor(min(found, 40) * _BINS_PER_TEN), -1))
        yield from batched(bins(), schema, 10_000)

    tests = scanned.select("tested").mapInArrow(judge, "encoding int, class int, bin int")
    counts: dict[tuple[int, int], dict[int, int]] = {}
    for row in tests.groupBy("encoding", "class", "bin").count().collect():
        counts.setdefault((row["encoding"], row["class"]), {})[row["bin"]] = row["count"]
    needed = {}
    for group, bins in counts.items():
        total, found = sum(bins.values()), 0
        for b in sorted((b for b in bins if b >= 0), reverse=True):
            found += bins[b]
            if 10 ** (-b / _BINS_PER_TEN) * total <= false_share * found:
                needed[group] = b / _BINS_PER_TEN
    return needed


def _is_secret(string: str, encoding: int, probability: float, pairs: np.ndarray, needed: dict) -> bool:
    least = needed.get((encoding, length_class(len(string))), math.inf)
    return probability >= REJECT and least < math.inf and evidence(string, encoding, pairs) >= least


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, known (array of kind, start, end) and tested (array of start,
    end, encoding, probability, string) of every row's whole text, positions in
    code points, ends exclusive. A null text counts as empty; repeated rows
    are scanned once each."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    test = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("encoding", pa.int32()),
                      ("probability", pa.float64()), ("string", pa.string())])
    schema = pa.schema([("doc_id", pa.int64()), ("known", pa.list_(span)), ("tested", pa.list_(test))])

    def work(batches):
        def found():
            for doc_id, text in rows(batches, "doc_id", "text"):
                known = known_secrets(text or "")
                yield (doc_id, [dict(kind=k, start=a, end=b) for k, a, b in known],
                       [dict(start=a, end=b, encoding=n, probability=p, string=s)
                        for a, b, n, p, s in random_strings(text or "", known)])
        yield from batched(found(), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
               .mapInArrow(work, "doc_id long, known array<struct<kind:string,start:long,end:long>>, tested array<"
                                 "struct<start:long,end:long,encoding:int,probability:double,string:string>>")


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """doc_id, known and random (arrays of kind, start, end) of every row."""
    scanned = LineageCutter(docs.sparkSession, "secrets")(scan(docs))
    pairs = pair_evidence(scanned)
    needed = evidence_needed(scanned, pairs, false_share)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def work(batches):
        for batch in batches:
            kept = [[dict(kind="random", start=t["start"], end=t["end"]) for t in tested
                     if _is_secret(t["string"], t["encoding"], t["probability"], pairs, needed)]
                    for tested in batch.column("tested").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("known"), pa.array(kept, pa.list_(span))],
                                  names=["doc_id", "known", "random"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return scanned.mapInArrow(work, f"doc_id long, known {spans}, random {spans}")


def redact(docs: DataFrame, false_share: float = 0.01, mark: str = "[secret]") -> DataFrame:
    """The documents, each secret in their texts replaced by ``mark``. All
    rows and columns stay; a null text stays null. The corpus is scanned
    twice: for the evidence that random strings need, then to replace."""
    scanned = LineageCutter(docs.sparkSession, "secret-tests")(scan(docs).where(F.size("tested") > 0).select("tested"))
    pairs = pair_evidence(scanned)
    needed = evidence_needed(scanned, pairs, false_share)
    text_at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        known = known_secrets(text)
        spans = [s[1:] for s in known] + [
            (a, b) for a, b, n, p, s in random_strings(text, known) if _is_secret(s, n, p, pairs, needed)]
        out, at = [], 0
        for a, b in sorted(spans):
            if a >= at:
                out += [text[at:a], mark]
            at = max(at, b)
        return "".join([*out, text[at:]])

    def work(batches):
        for batch in batches:
            texts = batch.column(text_at)
            yield batch.set_column(text_at, batch.schema.field(text_at),
                                   pa.array(map(clean, texts.to_pylist()), texts.type))

    return docs.mapInArrow(work, docs.schema)
