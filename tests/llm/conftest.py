"""Small document tables with odd rows."""

import pytest

DOCS = "doc_id long, text string, source string, lang string, score string, `known` int"


@pytest.fixture
def docs(spark):
    """Build documents from (doc_id, text[, source[, lang]]); two more columns have names that operators use themselves."""
    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), "extra", 7) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return build
