import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCS = "doc_id long, text string, lang string, score string, class string, part string"


@pytest.fixture
def docs(spark):
    """Makes a documents table; some extra columns have names that the operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", None, "y") for i, t in rows], DOCS).repartition(3)
    return make
