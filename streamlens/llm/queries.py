"""The operators of this package applied to stored tables.

Each function takes the session and the folder of ``<table>.parquet`` and
covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import (alignment, attribution, language, mixing, neighbours, packing, phrases, secret_scan, simhash,
                            token_files, url_filter)
from streamlens.llm.tokens import tokenizer_json

BYTE_TOKENIZER, WORD_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url with the rule that fits it and whether to allow it.

    A page shows the document that the number in its path names, so that
    document's label tells whether the page is good: of good quality and not
    toxic.
    """
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_filter.path_of(F.col("url").cast("string")), "/([0-9]{1,18})", 1)
    labels = _table(spark, base_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    labelled = pages.withColumn("doc_id", F.nullif(number, F.lit("")).cast("long")).join(labels, "doc_id")
    return url_filter.judge_urls(pages, labelled.select("url", "good"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the component of near-duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to files and read them back: where each
    document starts, its length and a checksum of its ids."""
    manifest = token_files.write_token_files(_table(spark, base_dir, "documents"), tokenizer_json(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in training windows of 2048 ids."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_json(WORD_TOKENIZER))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    known = F.array_join(F.transform("known", text), ",")
    place = lambda s: F.array_position(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"])
    order = lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s.alias("span"))
    every = F.transform(F.array_sort(F.transform(F.concat("known", "random"), order)), lambda s: text(s["span"]))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(known.cast("binary"), 256).alias("base_sha256"),
                        F.array_join(every, ",").alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of them, chosen by a
    checksum of doc_id, is held out from learning to measure accuracy on."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.predict(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrase_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, and how near each is to a
    half-changed copy of itself and to the next document."""
    return phrases.fingerprint_and_neighbours(_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return attribution.section_tokens(_table(spark, base_dir, "documents"), tokenizer_json(BYTE_TOKENIZER))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability in the target mix, and whether it is drawn."""
    return mixing.mix(_table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How byte-level and SentencePiece tokens of every document overlap."""
    return alignment.align_documents(_table(spark, base_dir, "documents"), tokenizer_json(BYTE_TOKENIZER),
                                     alignment.piece_model(PIECE_TOKENIZER))
