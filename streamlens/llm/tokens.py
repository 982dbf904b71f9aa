"""Token ids of whole texts, made by the ``tokenizers`` library.

The library spends most of its time on splitting and normalising text, and
web text repeats its words. :class:`TextEncoder` therefore cuts texts into
words with the white space before them, encodes each distinct word once and
joins the stored ids. Arrow finds the distinct words of many texts at a time,
so that Python handles each of them once and not every place where it stands.
The cuts lie where a non-space character meets white space; pre-tokenizers
that split there anyway (byte-level and word-end BPE) give the same ids as for
the whole text, which the tests check. They also split after a line break
before a word and before punctuation that ends one, so new words are made of
stored parts. Words of letters alone, most of them, are single pre-tokens and
go straight to the tokenizer's BPE model.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word with the white space before it, or white space at the end.
_WORDS = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, the tokenizers do not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
# Whether a byte is white space, and the UTF-8 bytes of white space beyond ASCII.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big")
                for c in (0x85, 0xa0, 0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029, 0x202f, 0x205f, 0x3000)]

# Texts are cut into words in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22

# Distinct words in a worker process's store. A full one is kept as well until
# the next is full; words still in use move on.
STORED_WORDS = 600_000
# Longer words are encoded each time, which bounds the store's memory.
STORED_LENGTH = 64


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: the
    folder that the environment variable TOKENIZER_DIR names). It is read
    once where the job starts and travels to the tasks with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: its own
    if printable, the others take the alphabet's remaining ones in order."""
    from tokenizers.pre_tokenizers import ByteLevel
    alphabet = sorted(ByteLevel.alphabet())
    spare = iter([c for c in alphabet if ord(c) > 255])
    return {b: chr(b) if chr(b) in alphabet else next(spare) for b in range(256)}


def _ends_letters(c: str) -> bool:
    """Whether a letter or digit is still one, without a mark after it, when
    it has been normalised and lower-cased; a mark would join what follows."""
    return c.isalnum() and (c.isascii() or (is_normalized("NFC", c) and c.lower().isalnum()))


class WordStore(dict):
    """What ``make`` gives for each word, made when a word is first looked up.
    :meth:`trim` sets a full store aside as ``older``; words still in use move
    back from there, and the rest goes when the store is full again."""

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def trim(self) -> None:
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str):
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if len(word) <= STORED_LENGTH:
            self[word] = found
        return found


class WordEncoder:
    """Token ids of single words. ``lower`` and ``drops_space`` tell what the
    tokenizer's normalizer and pre-tokenizer do to letters and white space."""

    def __init__(self, tokenizer, lower: bool, drops_space: bool):
        self.tokenizer, self.lower, self.drops_space = tokenizer, lower, drops_space
        self.merge, self.byte_letters = tokenizer.model.tokenize, byte_letters()
        self.space = self.byte_letters[ord(" ")]
        self.stored = WordStore(self.packed, STORED_WORDS)

    def packed(self, word: str) -> bytes:
        """Ids as little-endian uint32 bytes."""
        if not word:
            return b""
        if word[0] == "\n" and word[1:] and not word[1].isspace():
            return self.stored["\n"] + self.stored[word[1:]]
        bare = word.rstrip(punctuation)
        if bare and len(bare) < len(word) and _ends_letters(bare[-1]):
            return self.stored[bare] + self.stored[word[len(bare):]]
        return array("I", self.encode(word)).tobytes()

    def encode(self, word: str) -> list[int]:
        bare = word[1:] if word[0] == " " else word
        if self.lower and not bare.islower():
            # A capital sigma is lower-cased by its place in the word, but not by the tokenizers.
            bare = "" if "\u03a3" in bare else bare.lower()
        if bare.isalpha() and (bare.isascii() or is_normalized("NFC", bare)):
            letters = bare if bare.isascii() else bare.encode().decode("latin-1").translate(self.byte_letters)
            if word[0] == " " and not self.drops_space:
                letters = self.space + letters
            return [t.id for t in self.merge(letters)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def word_bounds(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Bounds of the words in UTF-8 bytes: those of the texts, and each place
    where white space follows another character."""
    space = _IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    np.greater(space[1:], space[:-1], out=cut[1:-1])
    wide = np.flatnonzero(cut[1:-1] & (data[:-1] > 127)) + 1
    last = data[wide - 3].astype(np.int64) << 16 | data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    cut[wide[np.isin(last, _WIDE_SPACES) | np.isin(last & 0xffff, _WIDE_SPACES)]] = False
    cut[texts] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts. Strings of special tokens get those tokens' ids, or count
    as ordinary text if ``plain``."""

    def __init__(self, definition: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        self.tokenizer.model._resize_cache(0)  # words are stored here instead
        self.vocabulary = self.tokenizer.get_vocab_size()
        self._special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self._drops_space = encode("a b") == encode("a \n b") == encode("a") + encode("b")
        self.words = WordEncoder(self.tokenizer, encode("A") == encode("a"), self._drops_space)
        self._spans: dict[str, bytes] = {}

    def _is_odd(self, text: str) -> bool:
        """Whether a text has to be encoded whole, as words would not show it."""
        return any(mark in text for mark in self._special) or _ODD_SPACE.search(text) is not None

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids (little-endian uint32) of a whole text; null is empty."""
        return next(self.ids_of_all(pa.array([text], pa.large_string())))

    def ids_of_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """What :meth:`ids` gives for each text of a string column, in order."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            full = (ends[start - 1] if start else 0) + BLOCK_BYTES
            end = max(start + 1, int(np.searchsorted(ends, full, side="right")))
            yield from self._block(texts.slice(start, end - start))
            start = end

    def rows(self, batches: Iterable[pa.RecordBatch], key: str, text: str) -> Iterator[tuple[int, np.ndarray]]:
        """Column ``key`` and the ids of column ``text`` for every row."""
        for batch in batches:
            yield from zip(batch.column(key).to_pylist(), self.ids_of_all(batch.column(text)))

    def _block(self, texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
        """Ids of some texts, whose distinct words are looked up once each."""
        odd = pc.match_substring_regex(texts, _ODD_SPACE.pattern)
        for mark in self._special:
            odd = pc.or_(odd, pc.match_substring(texts, mark))
        whole = {k: texts[k].as_py() for k in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()}
        if whole:
            texts = pc.if_else(odd, "", texts)
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(bounds[0], bounds[-1] - bounds[0])
        bounds = bounds - bounds[0]
        cuts = word_bounds(np.frombuffer(data, dtype=np.uint8), bounds)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
        stored = self.words.stored
        stored.trim()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._drops_space:
            distinct = map(str.strip, distinct)
        found = pa.array(map(stored.__getitem__, distinct), pa.large_binary()).take(words.indices)
        at = np.frombuffer(found.buffers()[1], dtype=np.int64)[np.searchsorted(cuts, bounds)] // 4
        ids = np.frombuffer(found.buffers()[2] or b"", dtype="<u4")
        for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if k in whole:
                yield np.array(self.tokenizer.encode(whole[k], add_special_tokens=False).ids, dtype="<u4")
            else:
                yield ids[a:b]

    def spans(self, text: str | None) -> np.ndarray:
        """(start, end) of each token in code points of the whole text."""
        if not text:
            return np.zeros((0, 2), dtype=np.int64)
        if self._is_odd(text):
            code = self.tokenizer.encode(text, add_special_tokens=False)
            return np.array(code.offsets, dtype=np.int64).reshape(-1, 2)
        known = self._spans
        words = _WORDS.findall(text)
        if len(known) > STORED_WORDS:
            known.clear()
        missing = [word for word in set(words) if word not in known]
        if missing:
            for word, code in zip(missing, self.tokenizer.encode_batch(missing, add_special_tokens=False)):
                known[word] = array("I", chain.from_iterable(code.offsets)).tobytes()
        parts = list(map(known.__getitem__, words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        tokens = np.fromiter(map(len, parts), np.int64, len(words)) // 8
        return np.frombuffer(b"".join(parts), dtype="<u4").reshape(-1, 2) + np.repeat(np.cumsum(size) - size, tokens)[:, None]


@lru_cache(maxsize=2)
def encoder(definition: str, plain: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer, shared by the tasks it runs."""
    return TextEncoder(definition, plain)
