import pytest

from plumbline.session import share_package


@pytest.fixture(autouse=True)
def workers(spark):
    share_package(spark)


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) rows, with columns whose names the operators use too."""
    def build(*rows):
        full = [(i, t, "en", "s", len(t or ""), "other") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, variant string")
    return build
