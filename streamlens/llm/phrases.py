"""Phrase fingerprints: how much of two texts compresses alike.

A Lempel-Ziv parse cuts a text into phrases, each the shortest piece that has
not been a phrase before. The set of phrases is the dictionary a compressor
would build; the shares of equal minimum hashes of two such sets estimate
their overlap.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows
from streamlens.session import LineageCutter

HASHES = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.random.default_rng(7).integers(0, 1 << 63, size=(2, HASHES), dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64, kept for later texts."""
    if len(_powers.get(base, ())) < size:
        _powers[base] = np.cumprod(np.r_[np.uint64(1), np.full(max(size, 1 << 16), base, dtype=np.uint64)])
    return _powers[base][:size]


def phrase_ends(text: str) -> list[int]:
    """Ends of the phrases; what is left at the end of a text is a phrase
    that it already has."""
    seen, ends, phrase = set(), [], ""
    add, end = seen.add, ends.append
    for at, character in enumerate(text, 1):
        phrase += character
        if phrase not in seen:
            add(phrase)
            end(at)
            phrase = ""
    return ends


def signature(text: str) -> np.ndarray:
    """Minimum hashes (16 bits each) of the phrases of a whole text."""
    ends = np.array(phrase_ends(text), dtype=np.int64)
    if not len(ends):
        return np.full(HASHES, 0xFFFF, dtype=">u2")
    starts = np.r_[0, ends[:-1]]
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    sums = np.r_[np.uint64(0), np.cumsum(letters * _power(_BASE, len(letters)))]
    hashed = (sums[ends] - sums[starts]) * _power(_INVERSE, len(letters))[starts]
    hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    least = np.full(HASHES, ~np.uint64(0))
    for at in range(0, len(hashed), 4096):
        mixed = hashed[at:at + 4096, None] * _MIX[0] + _MIX[1]
        np.minimum(least, mixed.min(axis=0), out=least)
    return (least >> np.uint64(8) & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])
_DDL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compare(doc_id, text, own, following, other) -> tuple:
    changed = edited(text, following)
    new = signature(changed)
    return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
            own.tobytes().hex(), new.tobytes().hex(), likeness(own, new), likeness(own, other))


def fingerprint_and_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how alike each is to its own edited text
    and to the next document in ascending doc_id (after the last: the first).

    Texts are shuffled once, into ranges of doc_id, and compared in passing.
    The last document of a range meets the first of the next range in a small
    second step that holds two texts per range. Null texts count as empty;
    empty texts are alike, and unlike all others. Rows that repeat a doc_id
    follow each other; rows without a doc_id come first.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([*_RESULT, ("part", pa.int32()), ("is_first", pa.bool_()), ("text", pa.string())])

    def work(batches):
        part = TaskContext.get().partitionId()

        def found():
            last = None
            for doc_id, text in rows(batches, "doc_id", "text"):
                text = text or ""
                own = signature(text)
                if last:
                    yield *_compare(*last, text, own), None, None, None
                else:
                    yield doc_id, None, None, None, None, None, None, part, True, text
                last = doc_id, text, own
            if last:
                yield last[0], None, None, None, None, None, None, part, False, last[1]

        yield from batched(found(), schema)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text"))
    found = LineageCutter(spark, "phrase-fingerprints")(
        ordered.mapInArrow(work, f"{_DDL}, part int, is_first boolean, text string"))
    edges = found.where("part IS NOT NULL")
    # One number per range of documents.
    parts = sorted(r.part for r in edges.where("is_first").select("part").collect())
    after = dict(zip(parts, parts[1:] + parts[:1]))
    step = spark.createDataFrame(list(after.items()) or [(None, None)], "part int, following int")
    pairs = (edges.where("NOT is_first").select("part", "doc_id", "text").join(step, "part")
                  .join(edges.where("is_first").select(F.col("part").alias("following"), F.col("text").alias("next")),
                        "following").select("doc_id", "text", "next"))

    def finish(batches):
        yield from batched((_compare(doc_id, text, signature(text), following, signature(following))
                            for doc_id, text, following in rows(batches, "doc_id", "text", "next")), _RESULT)

    return found.where("part IS NULL").select(*_RESULT.names).unionByName(pairs.mapInArrow(finish, _DDL))
