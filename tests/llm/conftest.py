import pytest

#: Texts that break careless code; all are made up.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "é", "漢字かな交じり文", "x" * 70_000, "word " * 30_000, "İstanbul ÀÉ ß", "a b c", "tab\tand\r\nline", "\x1c \x1d", "🙂🙂 smile"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated rows, a missing id, and columns whose names operators use themselves."""
    rows = [(i, text, "en", "host", 1, "k", 2.0, True) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[0], rows[4], rows[4], (None, "no id here", None, None, None, None, None, None), (None, "a", None, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score double, kept boolean"
    return spark.createDataFrame(rows, schema).withColumnRenamed("n_chars", "length").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
