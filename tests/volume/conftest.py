from __future__ import annotations

import pytest

from tests.workload import without_broadcasts


@pytest.fixture
def large(spark):
    return without_broadcasts(spark)
