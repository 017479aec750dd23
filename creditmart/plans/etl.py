"""Feed-to-store jobs: bronze ingest, silver cleaning, loan merge, labels, features and checks.

Every function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.  Jobs that maintain a store write it
partitioned by ``snapshot_date`` under the workspace folder and return what
was stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import features as feat
from creditmart.operators import loans as ln
from creditmart.operators import quality
from creditmart.plans.context import Workspace
from creditmart.sources.store import read_csv
from creditmart.sources.tables import FEEDS, SCHEMAS


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned loan snapshots with delinquency columns, stored by month."""
    ws = Workspace(spark, data_dir)
    return ws.write(ws.silver_loans, "silver_loans")


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer attributes, stored by month."""
    ws = Workspace(spark, data_dir)
    return ws.write(ws.silver_attributes, "silver_attributes")


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned financial profiles, stored by month."""
    ws = Workspace(spark, data_dir)
    return ws.write(ws.silver_financials, "silver_financials")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clickstream counts, stored by month."""
    ws = Workspace(spark, data_dir)
    return ws.write(ws.silver_clickstream, "silver_clickstream")


def loan_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current report per loan and month, later restatements winning, stored by month."""
    ws = Workspace(spark, data_dir)
    return ws.write(ws.merged_loans, "merged_loans")


def label_store(spark: SparkSession, data_dir: str, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Labels at month on book ``mob``, of every month that has any; the stored table is replaced."""
    ws = Workspace(spark, data_dir)
    labels = ln.label_store(ws.merged_loans, dpd, mob)
    return ws.write(labels, "label_store")


def cohort_bad_rate_m6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each origination cohort 30+ days past due at month six."""
    ws = Workspace(spark, data_dir)
    return ln.cohort_bad_rate(ws.labels)


def vintage_curve(spark: SparkSession, data_dir: str, dpd: int = 30, started_before="2024-01-01") -> DataFrame:
    """Bad rate by month on book for loans started before the cutoff."""
    ws = Workspace(spark, data_dir)
    return ln.vintage_curve(ws.merged_loans, dpd, started_before)


def final_outcomes(
    spark: SparkSession, data_dir: str, installment: int = 10, dpd: int = 30, started_before="2024-01-01"
) -> DataFrame:
    """Status of each loan at its last installment."""
    ws = Workspace(spark, data_dir)
    return ln.final_outcomes(ws.merged_loans, installment, dpd, started_before)


def delinquency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates between numbers of missed installments from each month to the next."""
    return ln.delinquency_transitions(Workspace(spark, data_dir).merged_loans)


def label_revisions(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Changes of each month's labels by reports that came after training first used them."""
    return ln.label_revisions(Workspace(spark, data_dir).inputs.loans, days)


def clickstream_lookback(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Mean clickstream activity of each applicant over the months before origination."""
    ws = Workspace(spark, data_dir)
    keys = ws.merged_loans.where(F.col("mob") == 0)
    return feat.clickstream_lookback(keys, ws.silver_clickstream, months)


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time feature row per originated loan, stored by origination month."""
    ws = Workspace(spark, data_dir)
    return ws.write(ws.features, "feature_store")


def loan_feed_quality(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Per-month validation report of the loan feed."""
    ws = Workspace(spark, data_dir)
    return quality.loan_feed_quality(ws.inputs.loans, lateness_days)


def load_csv_feeds(ws: Workspace, folder: str) -> DataFrame:
    """Load the four feeds from headered CSV in ``folder/<feed>``, store them by date and report what was loaded."""
    loaded = {name: ws.write(read_csv(ws.spark, f"{folder}/{name}", SCHEMAS[name]), f"loaded/{name}") for name in FEEDS}
    return reduce(DataFrame.unionByName, [quality.column_profile(df, name) for name, df in loaded.items()])


def profile_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting customer-month keys in the three customer feeds."""
    ws = Workspace(spark, data_dir)
    parts = [
        quality.key_quality(ws.inputs.table(name), name)
        for name in ("attributes", "financials", "clickstream")
    ]
    return reduce(DataFrame.unionByName, parts)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, months covered and first and last month of each feed."""
    ws = Workspace(spark, data_dir)
    parts = [quality.table_summary(ws.inputs.table(name), name) for name in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def month_spine(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """First-of-month calendar; bounds default to the loan feed's first and last dates."""
    ws = Workspace(spark, data_dir)
    return quality.month_spine_of(ws.inputs.loans.select("snapshot_date"), start, end)


def partition_audit(spark: SparkSession, data_dir: str, start="2023-01-01", end="2024-12-01", label_mob: int = 6) -> DataFrame:
    """Which expected months of each feed and gold store hold rows, and how many."""
    ws = Workspace(spark, data_dir)
    spine = quality.month_spine_of(ws.inputs.loans.select("snapshot_date"), start, end)
    first = F.lit(start).cast("date")
    tables = FEEDS + ["feature_store"]
    expected = spine.select(
        F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"), "snapshot_date"
    ).unionByName(
        spine.where(F.col("snapshot_date") >= F.add_months(F.trunc(first, "month"), label_mob)).select(
            F.lit("label_store").alias("table_name"), "snapshot_date"
        )
    )
    sources = {name: ws.inputs.table(name) for name in FEEDS}
    sources["label_store"] = ws.labels
    sources["feature_store"] = ws.features
    counts = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
            for name, df in sources.items()
        ],
    )
    return quality.coverage(expected, counts)
