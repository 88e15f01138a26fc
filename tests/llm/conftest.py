import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session", autouse=True)
def package_on_workers():
    """Python workers import the library by its path."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def docs(spark: SparkSession):
    """Odd documents made up for the tests: nulls, no words, copies, near copies, repeated rows and a clashing column."""
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(1, base, "en", "x"), (2, base, "en", None), (3, base.replace("word7 ", "wordx "), "en", "x"), (4, None, None, "x"), (5, "", "en", "x"),
            (6, " \n\t ", "en", "x"), (7, "één überraschend kurzer Text", "de", "x"), (7, "één überraschend kurzer Text", "de", "x"),
            (8, " ".join(f"other{i % 997}" for i in range(30_000)), "en", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string")
