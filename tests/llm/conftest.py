import os
from pathlib import Path

import pytest

# Spark's Python workers import the library from the same place as the tests.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text) rows with extra columns whose names operators use inside."""

    def make(*rows):
        rows = [(k, *row) if isinstance(row, tuple) else (k, row) for k, row in enumerate(rows)]
        rows = [row if len(row) == 2 else row[1:] for row in rows]
        table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, id int, key string")
        return table.repartition(3)

    return make
