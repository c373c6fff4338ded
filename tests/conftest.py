import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from planflow.session import build_session

    out = tempfile.mkdtemp(prefix="planflow-test-")
    session = build_session(
        "local[8]",
        app_name="planflow-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.maxMetadataStringLength": "1000",  # plans name the folders they read in full
            "planflow.output.dir": os.path.join(out, "out"),
            "spark.checkpoint.dir": os.path.join(out, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
