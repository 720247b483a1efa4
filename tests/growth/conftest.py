import pytest

from vitrina.operators.skew import TASK_BYTES


@pytest.fixture
def session(spark):
    """Return a session that simulates large tables: no auto-broadcast and a low task size limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(TASK_BYTES, 16 << 10)
    return session
