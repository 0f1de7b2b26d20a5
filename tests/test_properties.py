"""Property tests: join cardinality, message round trips and the split."""

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roomsense.operators import fuse

BASE = datetime(2024, 1, 1, 10, 0)
ROOMS = st.sampled_from(["kitchen", "Kitchen", "kitchen ", "bed‑room", None])
MINUTES = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
KEYS = st.tuples(ROOMS, MINUTES)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _ts(m):
    return None if m is None else BASE + timedelta(minutes=m)


@SETTINGS
@given(st.lists(KEYS, max_size=8), st.lists(KEYS, max_size=8))
def test_join_cardinality_is_product_of_key_counts(spark, left, right):
    hum = spark.createDataFrame([(r, _ts(m), 1.0, 0.1) for r, m in left],
                                "room_id string, timestamp timestamp, humidity float, humidity_ratio float")
    co2 = spark.createDataFrame([(r, _ts(m), 2.0) for r, m in right],
                                "room_id string, timestamp timestamp, co2 float")
    a = Counter(k for k in left if None not in k)
    b = Counter(k for k in right if None not in k)
    assert fuse.join_humidity_co2(hum, co2).count() == sum(a[k] * b[k] for k in a)


FLOATS = st.one_of(st.none(), st.floats(width=32, allow_nan=True, allow_infinity=False))
