import pytest


@pytest.fixture
def docs(spark):
    def make(rows):
        """Documents from (doc_id, text) or (doc_id, text, source), with a clashing extra column."""
        full = [(r[0], r[1], r[2] if len(r) > 2 else "a", 1.5) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, score double")
    return make
