"""A corpus made ready for training, in five stages.

Language identification names each text's language and drops texts in none,
near-duplicates leave one document of each group, secrets are replaced in the
texts, documents are drawn to the target mix, and what remains is packed into
training windows. Each stage takes (spark, docs, sf_dir) and works on all that
the one before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import language, mixing, packing, secret_scan, simhash
from streamlens.llm.queries import WORD_TOKENIZER
from streamlens.llm.tokens import tokenizer_json
from streamlens.session import LineageCutter


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language, with the language identified as
    their lang; null texts and texts without a letter go. The mix is drawn by it."""
    return language.keep_determined(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced; n_chars follows."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target mix of sources, languages and topics."""
    return mixing.drawn_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training windows."""
    return packing.pack_documents(docs, tokenizer_json(WORD_TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written as
    Parquet below the shared work folder and read again by the next stage."""
    cut = LineageCutter(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, sf_dir))
    return docs
