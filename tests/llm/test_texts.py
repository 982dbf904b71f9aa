"""Languages, phrase fingerprints and secrets."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from streamlens.llm import language, mixing, phrases, queries, secret_scan


def test_languages_of_held_out_documents(spark, sf, documents):
    found = queries.document_languages(spark, sf).join(documents.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_rows(spark, documents, odd_docs, no_docs):
    model = language.fit(documents, sample_rows=400)
    found = {r.doc_id: r for r in language.predict(odd_docs, model).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (0, 1, 2, 9))
    assert found[4].lang_pred in ("de", "en", "es", "fr") and 0 < found[4].score <= 1
    kept = language.keep_determined(odd_docs, model)
    assert kept.schema == odd_docs.schema and {0, 1, 2, 9}.isdisjoint(r.doc_id for r in kept.collect())
    assert language.predict(no_docs, model).count() == 0
    assert {r.lang_pred for r in language.predict(odd_docs, language.fit(no_docs)).collect()} == {"und"}


def test_identified_language_decides_the_mix(spark, documents):
    """Documents without a language, or with a wrong one, are mixed by what their text says."""
    known = documents.where("lang IN ('en', 'fr')").select("doc_id", "text", "source", "lang")
    model = language.fit(known, sample_rows=400)
    lost = known.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "fr"))
    kept = language.keep_determined(lost, model)
    assert kept.columns == lost.columns
    right = kept.select("doc_id", F.col("lang").alias("found")).join(known, "doc_id")
    assert right.agg(F.avg((F.col("found") == F.col("lang")).cast("int"))).first()[0] > 0.95
    assert {r.language for r in mixing.mix(kept).select("language").distinct().collect()} == {"en", "fr"}


def plain_phrases(text):
    found, at = set(), 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in found:
            end += 1
        if end > len(text):
            break
        found.add(text[at:end])
        at = end
    return found


def test_phrases_and_likeness(documents):
    texts = [r.text for r in documents.where("doc_id < 40").collect()]
    for text in texts[:10]:
        ends = phrases.phrase_ends(text)
        assert {text[a:b] for a, b in zip([0, *ends], ends)} == plain_phrases(text)
    errors = []
    for a, b in zip(texts, texts[1:]):
        b = phrases.edited(a, b)
        x, y = plain_phrases(a), plain_phrases(b)
        errors.append(phrases.likeness(phrases.signature(a), phrases.signature(b)) - len(x & y) / len(x | y))
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.25


def test_fingerprints_follow_the_order(documents, odd_docs, no_docs):
    for docs in (documents.where("doc_id % 3 = 0"), odd_docs.distinct(), odd_docs.where("doc_id = 4")):
        texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
        found = {r.doc_id: r for r in phrases.fingerprint_and_neighbours(docs).collect()}
        assert len(found) == len(texts)
        for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
            r, half = found[doc_id], len(text) // 2
            changed = text[:len(text) - half] + following[:half]
            assert r.n_chars == len(text)
            assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
            assert r.fingerprint == phrases.signature(text).tobytes().hex()
            assert r.near_next == phrases.likeness(phrases.signature(text), phrases.signature(following))
    assert phrases.fingerprint_and_neighbours(no_docs).count() == 0


def plain_spans(text):
    kinds = {"assign": r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
             "access": "(AKIA([A-Z0-9]+))", "hex": "(([0-9a-f]+))"}
    size = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[1]) >= 20, "hex": lambda m: len(m[1]) >= 24}
    found = [(m.start(), list(kinds).index(k), f"{k}:{m.start()}:{m.end()}")
             for k, p in kinds.items() for m in re.finditer(p, text) if size[k](m)]
    return ",".join(s for *_, s in sorted(found))


def test_known_secrets(spark, sf, documents):
    found = {r.doc_id: r for r in queries.secret_spans(spark, sf).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        base = plain_spans(text)
        assert found[doc_id].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(found[doc_id].spans.split(","))
    assert sum(r.n_assign + r.n_access + r.n_hex for r in found.values()) > 0


def test_random_strings_are_found_and_words_are_not(spark):
    """Keys made up by the test, among long words, paths and numbers."""
    rng = random.Random(5)
    secrets = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=rng.randint(36, 60))) for _ in range(100)]
    plain = ["internationalization-and-localization", "abcdefghijklmnopqrstuvwxyz0123456789", "zzzzzzzzzzzzzzzzzzzzzzzzzzzz",
             "docs/reference/configuration/settings", "Donaudampfschifffahrtsgesellschaft"]
    rows = [(i, f"see {s} and more") for i, s in enumerate(secrets)] + [
        (1000 + i, f"see {plain[i % len(plain)]} and more") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hit = {r.doc_id for r in secret_scan.find_secrets(docs).where("size(random) > 0").collect()}
    assert len([i for i in hit if i < 1000]) >= 90 and not [i for i in hit if i >= 1000]
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert {i for i, text in clean.items() if "[secret]" in text} == hit


def test_keys_of_every_encoding_among_ordinary_strings(spark):
    """Keys made up by the test, a hundredth of all long strings; the others
    are made up of words, as names and paths are."""
    rng = random.Random(7)
    upper, lower, digits = string.ascii_uppercase, string.ascii_lowercase, string.digits
    kinds = [(digits + "ABCDEF", 24), (digits + "ABCDEF", 32), (upper + "234567", 32), (digits + lower, 32),
             (digits + upper, 32), (digits + upper + lower, 20), (digits + upper + lower + "+/", 32)]
    keys = ["".join(rng.choices(letters, k=size)) for letters, size in kinds for _ in range(20)]
    words = ("configuration reference settings international transport message handler response account street "
             "window history language network customer version2 release archive 2024 document").split()
    shapes = ["/".join, "-".join, "_".join, "".join, lambda w: "".join(w).upper(), lambda w: "".join(map(str.title, w))]
    plain = [shapes[i % 6](rng.choices(words, k=rng.randint(4, 6))) for i in range(100 * len(keys))]
    docs = spark.createDataFrame([(i, f"see {s} here") for i, s in enumerate(keys + plain)], "doc_id long, text string")
    hit = {r.doc_id for r in secret_scan.find_secrets(docs).where("size(random) + size(known) > 0").collect()}
    for n, kind in enumerate(kinds):
        assert len(hit & {*range(20 * n, 20 * n + 20)}) >= 16, kind
    assert len([i for i in hit if i >= len(keys)]) <= 0.02 * len(hit)


def test_redaction_of_odd_rows(odd_docs, no_docs):
    clean = secret_scan.redact(odd_docs)
    assert clean.schema == odd_docs.schema and sorted(map(str, clean.collect())) == sorted(map(str, odd_docs.collect()))
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_number_signs_are_no_letters():
    assert not any(map(language.has_letter, [None, "", "² ½ Ⅷ ① _ 12"])) and language.has_letter("² ½ é")
