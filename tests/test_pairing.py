from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import strategies as st

from depotwatch.config import Rules
from tests.awkward import EPOCH

TIMES = st.builds(
    lambda steps, jitter: EPOCH + timedelta(seconds=5 * steps, microseconds=jitter),
    st.integers(-9, 9),
    st.integers(-1, 1),
)
WAREHOUSE_TIME_LISTS = st.lists(
    st.tuples(st.sampled_from(["G1", "G1", "g1", None]), TIMES | st.none()),
    min_size=20,
    max_size=60,
)


def test_rejects_negative_tolerance():
    with pytest.raises(ValueError, match="tolerance"):
        Rules(tolerance=timedelta(seconds=-1))
