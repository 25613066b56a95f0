import pytest


@pytest.fixture()
def odd_rows(spark):
    """Made-up documents: nulls, empty and repeated texts, a very long one, and clashing column names."""
    rows = [
        (1, "Some plain words that stand here for a test of whole texts.", "en", "a", 1, "x"),
        (2, "Some plain words that stand here for a test of whole texts.", "en", "a", 2, None),
        (3, None, None, None, None, "x"),
        (4, "", "de", "b", 0, "x"),
        (5, " \n\t ", "de", None, 3, "x"),
        (6, "wort " * 30_000, "de", "b", 4, "x"),
        (7, "größe ñandú 漢字 🙂 " * 20, None, "c", 5, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, row string")
