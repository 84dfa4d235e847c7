import pytest

#: Columns of the documents table; further columns of any name may follow.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small documents table from (doc_id, text) pairs."""
    def build(rows, **more):
        made = spark.createDataFrame([(i, t, "en", f"site{(i or 0) % 2}", len(t or "")) for i, t in rows], DOCUMENT)
        return made.withColumns(more)
    return build
