import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent.parent))

SCHEMA = "doc_id long, text string, lang string, source string, score double, shard int"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts, ids from 0; some other columns have names that results use too."""

    def make(texts):
        rows = [(i, t, None if i % 5 == 0 else "en", None, 0.5, 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
