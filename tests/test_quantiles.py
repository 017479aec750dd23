"""Exact percentiles against Spark's own, which gather a column's values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from creditmart.operators.quantiles import exact_percentiles, ordered_keys, value_of


def test_keys_keep_the_order_of_doubles():
    values = [-np.inf, -1e300, -2.5, -5e-324, 0.0, 5e-324, 1.0, 1.0000000000000002, 1e300, np.inf]
    keys = ordered_keys(np.array(values)).tolist()
    assert keys == sorted(keys) and [value_of(k) for k in keys] == values
    assert ordered_keys(np.array([-0.0])) == ordered_keys(np.array([0.0]))


def test_percentiles_equal_a_sorted_list(spark):
    """Even, skewed, constant, few and missing values, both signs and very close ones."""
    n, ps = 60_000, [0.0, 0.01, 0.3, 0.5, 0.99, 1.0]
    rows = spark.range(n, numPartitions=5).select(
        F.randn(1).alias("normal"), F.exp(20 * F.randn(2)).alias("skewed"), F.lit(7).alias("constant"), (F.col("id") % 5 - 2).alias("few"),
        F.when(F.col("id") == 3, -1.5).alias("one"), F.lit(None).cast("double").alias("none"), (1 + F.rand(3) * 1e-13).alias("close"),
        F.when(F.rand(4) < 0.4, F.rand(5) - 0.5).otherwise(0.25).alias("half"),
    ).checkpoint()
    plain = rows.select(*(F.percentile(c, F.array(*map(F.lit, ps))).alias(c) for c in rows.columns)).first().asDict()
    assert exact_percentiles(rows, rows.columns, ps) == plain
    assert exact_percentiles(rows.limit(0), ["one"], ps) == {"one": None}
