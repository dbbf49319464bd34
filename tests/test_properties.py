"""Properties of the grouping primitives on generated rosters."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from slalom.operators.ranking import rank_within
from slalom.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

buckets = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                             st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=60)


@SETTINGS
@given(rows=buckets)
def test_split_ranks_equal_window_ranks(spark, rows):
    df = spark.createDataFrame([(b, v, i) for i, (b, v) in enumerate(rows)], "bucket string, v int, i int")
    order = [F.col("v").asc_nulls_first(), F.col("i")]
    plain = rank_within(df, ["bucket"], order, split_threshold=None)
    split = rank_within(df, ["bucket"], order, split_threshold=0, num_ranges=3)
    assert {r.i: r.rn for r in plain.collect()} == {r.i: r.rn for r in split.collect()}


def roster(spark, n, codes):
    rows = [(f"s{i:03d}", "", f"n{i}", dt.date(2010, 1, 1) + dt.timedelta(days=(i * 37) % 400),
             codes[i % len(codes)], "", "", "", "", "", "", "", "P", "", i) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMAS["students"])
