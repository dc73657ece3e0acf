import pytest

# Odd documents, made up for the tests: nulls, empty texts, repeated rows and
# ids, no letters, one very long word, and columns named like working columns.
ROWS = [
    (1, "The cat sat on the mat and looked at the dog", "en", "a", 1),
    (1, "The cat sat on the mat and looked at the dog", "en", "a", 1),
    (2, "The cat sat on the mat and looked at the dog", None, "b", 2),
    (3, None, "en", None, 3),
    (4, "", "en", "c", 4),
    (None, "Der Hund und die Katze sind in dem Haus", "de", "d", 5),
    (None, None, None, None, None),
    (5, " 12 ... \n\t !! ", "de", "e", 6),
    (6, "x" * 200_000, "en", "f", 7),
    (7, "Der Hund und die Katze sind in dem Haus", "de", "g", 8),
    (7, "Die Katze und der Hund sind nicht in dem Haus", "de", "h", 9),
]
SCHEMA = "doc_id long, text string, lang string, row_id string, copy long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
