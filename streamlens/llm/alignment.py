"""How the tokens of two tokenizers overlap on the same texts.

Both tokenizers encode a text, and the ends of their tokens in bytes are
intersected by galloping: each end of the shorter list is sought in the longer
one by exponential steps and a binary search, going on from the last find.
Common ends cut the tokens into groups, and the ranks of two neighbouring ends
differ by the tokens that overlap. Every pair of overlapping tokens is a link.
Over the corpus, a pair of token ids counts the documents that link it.

Both tokenizers cut where white space follows another character, so each
distinct word is aligned once and a text joins the results of its words.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows
from streamlens.llm.tokens import TextEncoder, WordStore, byte_letters
from streamlens.operators.joins import sized_broadcast
from streamlens.session import LineageCutter

_WORDS = re.compile(r"\s*\S+|\s+")
# White space that a tokenizer joins to the character before it, or does not
# count as white space: texts with it are aligned as one word.
_JOINED_SPACE = re.compile("[\r\x1c-\x1f]")
# Distinct words in a worker process's store, which holds up to twice as many.
STORED_WORDS = 400_000
_ALIGNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                      ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def gallop(ends: Sequence[int], end: int, at: int) -> int:
    """The first place from ``at`` on whose value is ``end`` or more, which
    the list must have: exponential steps, then a binary search."""
    step, last = 1, len(ends) - 1
    ahead = at
    while ends[ahead] < end:
        at, ahead, step = ahead + 1, min(ahead + step, last), 2 * step
    return bisect_left(ends, end, at, ahead)


def align(a: Sequence[int], a_ends: Sequence[int], b: Sequence[int], b_ends: Sequence[int]
          ) -> tuple[str, list[int]]:
    """The groups of token ids between common ends, written as
    ``a1,a2|b1;a3|b2,b3``, and the links: A's id in the high 32 bits, B's in
    the low ones. Tokens are not empty, and both sides end together.

    The shorter side's tokens are taken in turn. The ends found for a token
    and for the one before it differ in rank by the tokens that it overlaps."""
    swapped = len(a) > len(b)
    if swapped:
        a, a_ends, b, b_ends = b, b_ends, a, a_ends
    groups, links = [], []
    start = begin = first = 0
    for k, end in enumerate(a_ends):
        last, own = gallop(b_ends, end, first), a[k]
        for other in b[first:last + 1]:
            links.append(other << 32 | own if swapped else own << 32 | other)
        first = last
        if b_ends[last] == end:
            first += 1
            short, long = (str(own) if start == k else ",".join(map(str, a[start:k + 1])),
                           str(b[last]) if begin == last else ",".join(map(str, b[begin:first])))
            groups.append(f"{long}|{short}" if swapped else f"{short}|{long}")
            start, begin = k + 1, first
    return ";".join(groups), links


class Aligner:
    """Aligns byte-level tokens (A) of a space and the text with SentencePiece
    tokens (B) of the text, to which that model adds the space itself."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.a = TextEncoder(definition, plain=True)
        self.b = SentencePieceProcessor(model_proto=model)
        byte = {letter: value for value, letter in byte_letters().items()}
        self.a_bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in self.a.tokenizer.get_vocab().items()
                        if all(c in byte for c in token)}
        piece = lambda i: (bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                           else self.b.id_to_piece(i).replace("▁", " ").encode())
        self.b_bytes = [piece(i) for i in range(self.b.get_piece_size())]
        self.gap = self.b.piece_to_id("▁")
        self.words = WordStore(self._word, STORED_WORDS)

    def _word(self, word: str) -> tuple[str, bytes, int] | None:
        """Groups, links (an int64 each) and number of A's tokens, or None if
        either side changes the text. Both sides also cut after a line break
        before a word, and before a full stop or comma that ends one: such
        words join the stored results of their parts."""
        at = 1 if word[0] == "\n" else -1 if word[-1] in ".," and word[-2:-1].isascii() and word[-2:-1].isalnum() else 0
        if at and word[1:] and not word[1].isspace():
            parts = self.words[word[:at]], self.words[word[at:]]
            if None in parts:
                return None
            (left, some, n), (right, more, m) = parts
            return f"{left};{right}", some + more, n + m
        a = self.a.words.encode(word)
        if word[0] == " ":
            b = self.b.encode(word[1:]) or [self.gap]
        else:  # the line break keeps the added space apart
            b = self.b.encode("\n" + word)[2:]
        raw = word.encode("utf-8", "surrogatepass")
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
            return None
        groups, links = align(a, [*accumulate(map(len, a_parts))], b, [*accumulate(map(len, b_parts))])
        return groups, array("q", links).tobytes(), len(a)

    def text(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of A and of B, groups, links, the groups' hex digest, and the
        distinct links with how often each occurs."""
        spaced = " " + (text or "")
        self.words.trim()
        words = [spaced] if _JOINED_SPACE.search(spaced) else _WORDS.findall(spaced)
        parts = [self.words[word] for word in words] if text else [None]
        if None in parts:
            return 0, 0, 0, 0, "", *np.zeros((2, 0), dtype=np.int64)
        groups, links, sizes = zip(*parts)
        joined = ";".join(groups)
        pairs = np.frombuffer(b"".join(links), dtype="<i8")
        n_groups, n_a = joined.count(";") + 1, sum(sizes)
        n_b = joined.count(",") + 2 * n_groups - n_a
        return n_a, n_b, n_groups, len(pairs), hashlib.sha256(joined.encode()).hexdigest(), \
            *np.unique(pairs, return_counts=True)


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The SentencePiece file ``name`` in ``folder`` (default: the folder that
    the environment variable TOKENIZER_DIR names), to travel to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per row: doc_id, numbers of tokens (n_a, n_b), groups and links, the
    SHA-256 of its groups, how many of its links are the most frequent one of
    their A id in the corpus (n_best), and the sum of their counts (count_sum).

    Null and empty texts, and texts that one tokenizer does not give back
    unchanged, have no tokens: zeros and an empty digest. Repeated rows come
    out repeated and count as documents of their own.
    """
    def work(batches):
        code, first = _aligner(definition, model), TaskContext.get().partitionId() << 40
        found = ((first + k, doc_id, *code.text(text)) for k, (doc_id, text) in enumerate(rows(batches, "doc_id", "text")))
        yield from batched(found, _ALIGNED, 1000)

    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
                  .mapInArrow(work, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                    "groups_sha256 string, pairs array<long>, times array<long>")
    cut = LineageCutter(docs.sparkSession, "alignment")
    aligned = cut(aligned)
    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    # An A id has no more partners than B has ids.
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = cut(held.select("pair", "docs", (F.col("docs") == most).alias("best")))
    known = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = aligned.select(*known, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(
        *known, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    return links.join(sized_broadcast(counts), "pair", "left").groupBy(*known).agg(
        total(F.when(F.col("best"), F.col("times")), "n_best"),
        total(F.col("times") * F.col("docs"), "count_sum")).drop("row")
