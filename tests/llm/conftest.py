import pytest

# Texts that the tests make up: null, empty, blank, odd white space, accents,
# repeated rows and one very long text.
ODD_TEXTS = [None, "", "   ", "a", "One two", "same words here today", "same words here today",
             "tab\tand\x0bbreak\x1c end   wide", "été ß \U0001f600 naïve", "1234 5678 !!", "word " * 40_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with extra columns whose names clash with results."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s", None, "x", 1.5)
            for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[-2])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, "
                                       "fingerprint string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet")
