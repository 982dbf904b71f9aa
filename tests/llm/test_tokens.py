import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from streamlens.llm import attribution, packing, token_files
from streamlens.llm.tokens import TextEncoder, WordStore, tokenizer_json
from tests.llm.conftest import ODD_TEXTS

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", NAMES)
def test_words_encode_like_whole_texts(documents, name):
    code, plain = TextEncoder(tokenizer_json(name)), Tokenizer.from_str(tokenizer_json(name))
    texts = [r.text for r in documents.select("text").limit(300).collect()]
    rng = random.Random(1)
    texts += ["".join(rng.choices("ab'sLl \t\n\r\x0b\x1c  .,1éé\U0001f600", k=30)) for _ in range(500)]
    texts += [t or "" for t in ODD_TEXTS]
    for text in texts:
        whole = plain.encode(text, add_special_tokens=False)
        assert code.ids(text).tolist() == whole.ids
        assert code.spans(text).tolist() == [list(s) for s in whole.offsets]


@pytest.mark.parametrize("name", NAMES)
def test_unusual_words_and_a_full_store(monkeypatch, name):
    monkeypatch.setattr("streamlens.llm.tokens.STORED_WORDS", 5)
    code, plain = TextEncoder(tokenizer_json(name)), Tokenizer.from_str(tokenizer_json(name))
    as_text = TextEncoder(tokenizer_json(name), plain=True)
    texts = ["ΑΣΑΣ Σ. x", "İstanbul, ŉa. Å Å.", " \n a  b\n\n c.  ", "don't. it's, 3.14 .a (., x", "éa. x ²a. a². _. a_",
             "e\u0301 ne\u0301, E\u0301a.", "ǅ ﬁ. 한국어 각, ไทย.", "x" * 100 + " " + "é" * 100 + ".", "<|endoftext|> a<|endoftext|>.", " . , ..",
             "হয়, হয় ঘোড়া. আষাঢ়", "पहाड़. पढ़, क़लम ज़रा.", "İ. ŉ, İstanbulİ."]
    for text in texts * 2:
        assert code.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text
    plain.encode_special_tokens = True
    for text in texts * 2:
        assert as_text.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", NAMES)
def test_many_texts_look_up_each_distinct_word_once(monkeypatch, name):
    code, plain = TextEncoder(tokenizer_json(name)), Tokenizer.from_str(tokenizer_json(name))
    looked_up = []

    class Counted(WordStore):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    code.words.stored = Counted(code.words.packed, 1000)
    assert [len(ids) for ids in code.ids_of_all(pa.array(["one two two"] * 500 + [None, ""]))] == [3] * 500 + [0, 0]
    assert len(looked_up) == 2
    # Texts made up for the test: wide and odd white space, line breaks, runs of punctuation, special tokens.
    rng = random.Random(2)
    signs = ["a", "Bc", "é", "é", "'s", " ", " ", "\n", "\xa0", "\x85", "\u2003", "\u3000", "р", "…", ".", "*", "_", "'", "7", "²",
             "e\u0301", "\u0338", "=", "\U0001f600"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(4000)]
    texts[::50] = ["\x1c a", "x<|endoftext|> y", None, ""] * 20
    monkeypatch.setattr("streamlens.llm.tokens.BLOCK_BYTES", 2000)
    for column in (pa.array(texts), pa.array(["cut", "off", *texts]).slice(2)):
        found = [ids.tolist() for ids in code.ids_of_all(column)]
        assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_files_round_trip(spark, documents, odd_docs, no_docs):
    definition = tokenizer_json(NAMES[0])
    code = TextEncoder(definition)
    for docs in (documents, odd_docs, no_docs):
        expected, start = [], 0
        for doc_id, text in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0]):
            ids = [*code.ids(text).tolist(), 0]
            expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
            start += len(ids)
        manifest = token_files.write_token_files(docs, definition)
        found = token_files.read_token_files(spark, manifest).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_one_document_reads_only_its_frames():
    out = io.BytesIO()
    out.close, kept = lambda: None, out
    writer = token_files.TokenFileWriter(out)
    for doc in range(50):
        writer.add(doc * 2, np.arange(doc * 10, dtype="<u4"))
    writer.close()
    data = bytearray(kept.getvalue())
    intact = token_files.TokenFile(pa.BufferReader(bytes(data)))
    data[int(intact.starts[7]) + 6] ^= 255  # damage one frame
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert file.read(40).tolist() == list(range(200))
    with pytest.raises(Exception):
        file.read(14)
    with pytest.raises(KeyError):
        file.read(15)


@pytest.mark.parametrize("which", ["documents", "odd_docs", "no_docs"])
def test_packing_holds_every_id_once(request, which):
    docs = request.getfixturevalue(which)
    definition = tokenizer_json(NAMES[1])
    code = TextEncoder(definition)
    pieces = [tuple(r) for r in packing.pack_documents(docs, definition, shard=100).collect()]
    texts = {r.doc_id: r.text for r in docs.collect()}
    copies = {}
    for r in docs.select("doc_id").collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    sums = dict.fromkeys(texts, 0)
    for doc_id, start, length, crc, total, _, _ in pieces:
        ids = np.append(code.ids(texts[doc_id]), 1).astype("<u4")
        assert total == len(ids) and crc == zlib.crc32(ids[start:start + length]) and length > 0
        sums[doc_id] += length
    assert sums == {d: (len(code.ids(t)) + 1) * copies[d] for d, t in texts.items()}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p[5], []).append((p[6], p[2]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_packing_prefers_lexical_neighbours():
    """Documents of two vocabularies, interleaved, share no window."""
    rng = np.random.default_rng(0)
    docs = [(k, 0, 256, rng.integers(1000 * (k % 2), 1000 * (k % 2) + 50, 256).astype("<u2")) for k in range(32)]
    out = packing.WindowWriter(0, 2048)
    pieces = [*packing.pack_shard(docs, out, np.ones(3000), 256.0), *out.close()]
    by_window = {}
    for p in pieces:
        by_window.setdefault(p[5], set()).add(p[0] % 2)
    assert len(by_window) == 4 and all(len(kinds) == 1 for kinds in by_window.values())


def test_shared_rare_words_decide_the_order():
    """Pairs of documents made up for the test: all hold common ids, and each
    pair shares rare ones of its own."""
    rng = np.random.default_rng(4)
    docs = [np.r_[rng.permutation(40)[:30], 100 + 10 * (k // 2) + np.arange(10), 5000 + k] for k in range(400)]
    counts = np.bincount(np.concatenate(docs), minlength=6000)
    orders = packing.id_orders(counts, np.log1p((400 - counts + 0.5) / (counts + 0.5)))
    near = [packing.signature(ids, orders) >> 31 for ids in docs]
    assert sum(near[k] == near[k + 1] for k in range(0, 400, 2)) > 150 and len(set(near)) > 150


def test_section_tokens(documents, odd_docs, no_docs):
    definition = tokenizer_json(NAMES[0])
    code = TextEncoder(definition)
    for docs in (documents.where("doc_id < 100"), odd_docs):
        found = attribution.section_tokens(docs, definition).groupBy("doc_id").sum("n_tokens").collect()
        copies = {r.doc_id: r["count"] for r in docs.groupBy("doc_id").count().collect()}
        assert dict(map(tuple, found)) == {r.doc_id: len(code.ids(r.text)) * copies[r.doc_id] for r in docs.collect()}
    assert attribution.section_tokens(no_docs, definition).count() == 0


def test_boundary_rules():
    spans = np.array([[0, 2], [2, 8], [8, 9]])
    ends = np.array([3, 9])
    assert attribution.attribute(spans, ends, "first").tolist() == [2, 1]
    assert attribution.attribute(spans, ends, "most").tolist() == [1, 2]
