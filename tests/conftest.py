import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_ROOT, "sf0.001")


def topic(spark, messages, start_seq=1):
    """A raw topic table from message texts (or dicts, dumped as JSON)."""
    rows = []
    for i, m in enumerate(messages):
        seq, text = (m if isinstance(m, tuple) else (start_seq + i, m))
        if isinstance(text, dict):
            text = json.dumps(text)
        rows.append((seq, text))
    return spark.createDataFrame(rows, "seq bigint, line string").selectExpr(
        "seq", "timestamp_millis(1772380800000 + seq) AS landed_at", "line")


def app_log(mid, ts, page_id=None, last=None, is_new="0", start=None, displays=None, during=1000, **extra):
    """A made-up app log line for tests."""
    doc = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "web", "ar": "110000"}, "ts": ts}
    if start is not None:
        doc["start"] = start
    if page_id is not None or last is not None:
        page = {"page_id": page_id, "during_time": during}
        if last is not None:
            page["last_page_id"] = last
        doc["page"] = page
    if displays is not None:
        doc["displays"] = displays
    doc.update(extra)
    return doc
