import os
from pathlib import Path

import pytest

# Workers import the package too, wherever the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

#: Odd texts that every operator must take: NULL, empty, white space, ties, one
#: very long word and one long text.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "One two three four five six seven."),
    (5, "one TWO three four five six seven."), (5, "one TWO three four five six seven."),
    (6, "x" * 300_000), (7, "é ß 🙂 \u00a0 \x1c end"), (8, "word " * 30_000), (9, "One two"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with odd texts and columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, "s", 0.5, "x") for i, t in ODD],
                                 "doc_id long, text string, lang string, source string, score double, node string")


@pytest.fixture(scope="session")
def no_documents(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
