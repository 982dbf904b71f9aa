import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamlens.llm import alignment
from streamlens.llm.tokens import byte_letters, tokenizer_json
from tests.llm.conftest import ODD_TEXTS

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
HARD = ["a▁b", "  two  gaps \n\n new. ,x", "e.g. 1.5, ². x² _. __,", "<|endoftext|> <s></s> <0x41>", "a\r\nb;\r c", " a", "\n", "\n\n.",
        "don't. isn't, 한국어. ไทย, \U0001f600.", "हिन्दी. বাংলা, tail ", "\tTab\x0bx\x1cy", "é. é, İ.", "x" * 90 + ". ."]


def tokens(text):
    """Ids and bytes of both sides' tokens of the whole text."""
    a, b = Tokenizer.from_str(tokenizer_json(A)), SentencePieceProcessor(model_proto=alignment.piece_model(B))
    a.encode_special_tokens = True
    byte = {c: n for n, c in byte_letters().items()}
    left = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
    raw = (" " + text).encode()
    return (left, right) if b"".join(x[1] for x in left) == raw == b"".join(x[1] for x in right) else ([], [])


def brute(texts):
    """Links by comparing all spans, groups by common ends."""
    found, held, links_of = [], Counter(), []
    for text in texts:
        left, right = tokens(text) if text else ([], [])
        spans = []
        for side in (left, right):
            ends = np.cumsum([0, *(len(x[1]) for x in side)]).tolist()
            spans.append([(i, a, b) for (i, _), a, b in zip(side, ends, ends[1:])])
        links = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]
        common = sorted({b for _, _, b in spans[0]} & {d for _, _, d in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, b in side if low < b <= high) for side in spans)
                  for low, high in zip([0, *common], common)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append([len(left), len(right), len(groups), len(links), digest])
        held.update(set(links))
        links_of.append(links)
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [tuple(row + [sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links)])
            for row, links in zip(found, links_of)]


def test_aligned_like_brute_force(spark, documents):
    texts = [r.text[:1500] for r in documents.where("text IS NOT NULL").orderBy("doc_id").limit(60).collect()]
    texts += [t and t[:3000] for t in ODD_TEXTS] + HARD + HARD[:2]
    rows = [(n // 2 if n % 9 else None, text, "x", 7) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, n_a int").repartition(4)
    found = alignment.align_documents(docs, tokenizer_json(A), alignment.piece_model(B))
    got = [tuple(r) for r in found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best",
                                          "count_sum").collect()]
    assert Counter(got) == Counter((row[0], *result) for row, result in zip(rows, brute(texts)))
    assert alignment.align_documents(docs.where("false"), tokenizer_json(A), alignment.piece_model(B)).collect() == []


def test_whole_texts_align_like_their_words():
    aligner = alignment.Aligner(tokenizer_json(A), alignment.piece_model(B))
    for text in HARD + ["word " * 40_000]:
        n_a, n_b, *_ = aligner.text(text)
        left, right = tokens(text)
        assert (n_a, n_b) == (len(left), len(right)), text


@given(st.lists(st.integers(1, 60), unique=True, min_size=1), st.integers(0, 60))
def test_gallop_finds_the_first_end(ends, wanted):
    ends = sorted(ends)
    wanted = min(wanted, ends[-1])
    for at in range(len(ends)):
        if at == 0 or ends[at - 1] < wanted:
            assert alignment.gallop(ends, wanted, at) == next(i for i, e in enumerate(ends) if e >= wanted and i >= at)
