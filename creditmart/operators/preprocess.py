"""Feature statistics and the model preprocessor: clip, fill with the median, standardise.

Fitting finds caps and medians first, then means and population deviations in one
wide aggregate.  Only counts of ranges and the fitted statistics, a few numbers
per input, reach the Spark driver.

Exact percentiles take a few more passes, which count values by ranges; pass
``relative_error > 0`` for approximate ones in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.operators.quantiles import exact_percentiles

DESCRIBE_PERCENTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def _percentiles(df: DataFrame, cols: list[str], ps: list[float], relative_error: float) -> dict[str, list[float] | None]:
    """Percentiles of each column, None for columns without values."""
    if relative_error <= 0:
        return exact_percentiles(df, cols, ps)
    accuracy = max(1, round(1 / relative_error))
    return df.agg(*(F.percentile_approx(F.col(c).cast("double"), ps, accuracy).alias(c) for c in cols)).first().asDict()


def _stack(one_row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row wide result with columns ``{name}__{field}`` into one row per name."""
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), *[F.col(f"`{n}__{f}`").alias(f) for f in fields])
            for n in names
        ]
    )
    return one_row.select(F.inline(rows))


def describe(df: DataFrame, cols: list[str], relative_error: float = 0.0) -> DataFrame:
    """Count, mean, sample deviation, range and tail percentiles of each column, NULLs ignored."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    percentiles = _percentiles(df, cols, DESCRIBE_PERCENTILES, relative_error)
    wide = df.agg(*aggs).select("*", *(F.lit(percentiles[c]).cast("array<double>").alias(f"{c}__p") for c in cols))
    fields = ["count", "mean", "std", "min", "max", "p"]
    long = _stack(wide, cols, fields)
    names = ["p01", "p05", "p50", "p95", "p99"]
    return long.select(
        "feature",
        F.col("count").cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "max",
        *[F.col("p")[i].alias(n) for i, n in enumerate(names)],
    )


def approx_quantiles(df: DataFrame, cols: list[str], qs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches) and exact non-NULL counts per column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.percentile_approx(v, qs, accuracy).alias(f"{c}__values"),
            F.count(v).alias(f"{c}__n"),
        ]
    long = _stack(df.agg(*aggs), cols, ["values", "n"])
    return long.select(
        "feature",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.coalesce("values", F.array_repeat(F.lit(None).cast("double"), len(qs))).alias("value"))).alias(
            "i", "qv"
        ),
        "n",
    ).select(
        "feature",
        F.col("qv.q").alias("q"),
        F.when(F.col("n") > 0, F.col("qv.value")).alias("value"),
        F.col("n").cast("long").alias("n"),
    )


@dataclass(frozen=True)
class InputStats:
    """Fitted preprocessing of one input."""

    feature: str
    lower: float | None
    upper: float | None
    median: float
    mean: float
    scale: float

    def z(self, value: Column) -> Column:
        """Clip to [lower, upper] (a NULL bound does not clip), fill NULL with the median, standardise."""
        v = value.cast("double")
        clipped = v
        if self.lower is not None:
            clipped = F.greatest(clipped, F.lit(float(self.lower)))
        if self.upper is not None:
            clipped = F.least(clipped, F.lit(float(self.upper)))
        filled = F.when(v.isNull(), F.lit(float(self.median))).otherwise(clipped)
        return (filled - F.lit(float(self.mean))) / F.lit(float(self.scale))


PREPROCESSOR_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


def fit_preprocessor(
    df: DataFrame, inputs: list[tuple[str, str]], relative_error: float = 0.0
) -> list[InputStats]:
    """Fit caps (1st and 99th percentiles), medians, means and population deviations.

    ``inputs`` is a list of (name, kind); kind 'flag' inputs are not clipped or
    standardised (mean 0, scale 1) and are filled with their plain median.
    Raises when an input is NULL in every row.
    """
    percentiles = _percentiles(df, [name for name, _ in inputs], [0.01, 0.99, 0.5], relative_error)
    caps = {}
    for name, kind in inputs:
        if percentiles[name] is None:
            raise ValueError(f"input {name} is NULL in every training row")
        lower, upper, median = percentiles[name]
        caps[name] = (None, None, median) if kind == "flag" else (lower, upper, median)

    second = []
    for name, kind in inputs:
        if kind == "flag":
            continue
        lo, hi, med = caps[name]
        filled = InputStats(name, lo, hi, med, 0.0, 1.0).z(F.col(name))
        second += [F.avg(filled).alias(f"{name}__mean"), F.stddev_pop(filled).alias(f"{name}__std")]
    moments = df.agg(*second).first() if second else {}

    fitted = []
    for name, kind in inputs:
        lo, hi, med = caps[name]
        if kind == "flag":
            fitted.append(InputStats(name, None, None, float(med), 0.0, 1.0))
            continue
        std = moments[f"{name}__std"]
        scale = 1.0 if (std is None or std == 0.0) else float(std)
        fitted.append(InputStats(name, float(lo), float(hi), float(med), float(moments[f"{name}__mean"]), scale))
    return fitted


def stats_frame(spark, fitted: list[InputStats]) -> DataFrame:
    """The fitted statistics as a table (feature, lower, upper, median, mean, scale)."""
    return spark.createDataFrame(
        [(s.feature, s.lower, s.upper, s.median, s.mean, s.scale) for s in fitted], PREPROCESSOR_SCHEMA
    )


def stats_from_rows(rows) -> list[InputStats]:
    """Fitted statistics from stored rows (for example one model version's coefficient rows)."""
    return [
        InputStats(r["feature"], r["lower"], r["upper"], r["median"], r["mean"], r["scale"]) for r in rows
    ]


def apply_preprocessor(df: DataFrame, fitted: list[InputStats], keep: list[str]) -> DataFrame:
    """Model-ready inputs: ``keep`` columns plus one transformed column per input, no NULLs."""
    return df.select(*keep, *[s.z(F.col(s.feature)).alias(s.feature) for s in fitted])


def apply_preprocessor_long(df: DataFrame, fitted: list[InputStats], keep: list[str], value_name: str = "value") -> DataFrame:
    """One row per input row and input: ``keep`` columns, ``feature`` and the transformed value."""
    pairs = F.array(
        *[F.struct(F.lit(s.feature).alias("feature"), s.z(F.col(s.feature)).alias(value_name)) for s in fitted]
    )
    return df.select(*keep, F.inline(pairs))
