import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, ids string, label string, key string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests: null, empty, blank, one word, very long, repeated rows and ids, null columns, and extra
    columns that bear names which operators use themselves."""
    prose = " ".join(f"word{i % 97} and other{i % 89} things." for i in range(400))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One"), (5, prose), (5, prose), (6, prose + " Almost the same."),
            (7, "x" * 30_000), (8, "Again and again. " * 900), (9, "Released under the MIT License.\nÄ line — über <|endoftext|>."),
            (None, "a row without an id"), (10, "Ein kurzer Satz,  mit zwei Leerzeichen.\n\n\nEnde")]
    return spark.createDataFrame([(i, t, None, "b" if (i or 0) % 2 else None, None, 7, "ids", "label", "key") for i, t in rows],
                                 SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    """Made-up labels, some of them null, repeated or of unknown documents."""
    rows = [(5, 1), (6, 1), (8, 0), (8, 0), (7, 0), (9, None), (None, 1), (99, 1)]
    return spark.createDataFrame([(i, q, 0) for i, q in rows], "doc_id long, quality int, toxic int")
