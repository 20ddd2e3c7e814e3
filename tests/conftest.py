import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tagwright.config import tune_session
from tagwright.functions.text import WordLists


def data_dir(sf: str) -> str:
    """Folder of the test tables at one scale; TEST_DATA_DIR must be set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    tune_session(session)
    yield session


@pytest.fixture(scope="session")
def shipped_stop_words(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "stop_words.parquet"))


@pytest.fixture(scope="session")
def fixture_lists(spark, shipped_stop_words):
    """Small hand-made word lists with the shipped stop words."""
    nouns = spark.createDataFrame(
        [(w,) for w in "salary manager shift child box class can running".split()], "lemma string"
    )
    exceptions = spark.createDataFrame([("children", "child")], "form string, lemma string")
    synonyms = spark.createDataFrame([("wages", "salaries")], "word string, replacement string")
    return WordLists.from_tables(shipped_stop_words, synonyms, nouns, exceptions)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
