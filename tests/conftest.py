from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from postwise.sources.envelope import ENVELOPE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postwise-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postwise-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def envelope(spark, rows):
    """Envelope DataFrame from (raw_id, loaded, payload) rows; extract time equals
    load time unless a fourth element gives it. Payload dicts become JSON text;
    strings are used as they are (to write malformed JSON)."""
    out = []
    for r in rows:
        raw_id, loaded, payload = r[0], ts(r[1]), r[2]
        extracted = ts(r[3]) if len(r) > 3 else loaded
        text = payload if (payload is None or isinstance(payload, str)) else json.dumps(payload)
        out.append((raw_id, extracted, loaded, text))
    return spark.createDataFrame(out, ENVELOPE_SCHEMA)
