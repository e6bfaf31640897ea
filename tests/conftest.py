import os
import tempfile
import time

import pytest

from forkline.session import build_session

# Collected timestamps are converted in the process time zone; pin it to UTC
# so they compare equal to the UTC values the jobs compute.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forkline-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="forkline-test-")
