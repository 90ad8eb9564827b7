"""Small document tables with odd rows. All texts are made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, ids string, offset string, _tokens int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from ``(doc_id, text)``; columns that operators use inside clash."""
    def build(rows):
        full = [(i, t, None if n % 5 == 4 else "en", None if n % 7 == 6 else f"s{n % 3}", None, "x", "y", "z", n)
                for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, DOCS)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long and repeated texts, a repeated row and an id without text."""
    long_text = "many words of plain text follow here \n" * 5_000
    return [(1, "one short text"), (2, None), (3, ""), (4, "  \n\t "), (5, long_text), (6, "one short text"),
            (7, "x" * 30_000), (1, "one short text"), (8, "é 漢字 😀 a  b \n \n c")]
