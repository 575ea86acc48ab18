"""Tests for values built in one Spark task and shared with all other tasks."""

import os

import numpy as np
import pytest

from bestiary.llm.shared import share
from bestiary.storage.scratch import materialize


@pytest.mark.parametrize("count", [0, 1001])
def test_shared_value_is_built_on_executor_from_all_rows(spark, count):
    def build(table):
        return os.getpid(), np.ones(3, bool), np.sort(table["id"].to_numpy())

    builder_pid, flags, ids = share(materialize(spark.range(count)), build).value
    assert builder_pid != os.getpid()
    assert (flags.tolist(), ids.tolist()) == ([True] * 3, list(range(count)))
    assert ids.flags.aligned
