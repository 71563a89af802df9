import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
build_session = __import__("doorknock.session", fromlist=["build_session"]).build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("doorknock-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="doorknock-test-ckpt-"))
    session.conf.set("doorknock.output.dir", tempfile.mkdtemp(prefix="doorknock-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def rows_of(df):
    """Rows as sorted tuples, for order-free comparison."""
    return sorted(tuple(r) for r in df.collect())


def plain_proper_case(text):
    """Proper case word by word, to hold the column expression against."""
    def cased(word):
        if word.upper() in {"JR", "SR", "II", "III", "IV", "V"}:
            return word.upper()
        mark = "'" if "'" in word else "-"
        return mark.join(part.capitalize() for part in word.split(mark))
    return " ".join(cased(word) for word in text.split(" "))
