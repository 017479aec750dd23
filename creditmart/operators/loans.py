"""Loan snapshot merge, delinquency labels and portfolio bad-rate views.

The merge keeps one current report per (loan_id, snapshot_date).  It is a
``max`` over a struct whose leading fields are the precedence order, so it is
commutative and associative: Spark pre-aggregates map-side, batches can be
merged in any order, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.dates import SECONDS_PER_DAY, is_first_of_month, midnight_utc_seconds
from creditmart.operators.silver import (
    DERIVED_LOAN_COLS,
    LOAN_COLS,
    delinquency_columns,
    fill_loan_columns,
)

# Precedence of restated reports: latest arrival, then the largest overdue
# amount, then the greatest value of each other column in table order.
_PRECEDENCE = ["received_at", "overdue_amt"] + [
    c for c in LOAN_COLS if c not in ("received_at", "overdue_amt")
]
LABEL_MOB = 6  # month on book in which a loan is labelled


def merge_reports(loans: DataFrame) -> DataFrame:
    """One raw report per (loan_id, snapshot_date): the winner of the restatement rule.

    Input and output have the raw feed columns; NULL sorts lowest, which is
    Spark's struct ordering.
    """
    winner = F.max(F.struct(*[F.col(c).alias(c) for c in _PRECEDENCE])).alias("w")
    return (
        loans.groupBy("loan_id", "snapshot_date")
        .agg(winner)
        .select(*[F.col(f"w.{c}").alias(c) for c in LOAN_COLS])
    )


def upsert_loans(loans: DataFrame) -> DataFrame:
    """Current report per loan and month with the silver delinquency columns."""
    merged = merge_reports(loans.where(is_first_of_month("snapshot_date")))
    return delinquency_columns(fill_loan_columns(merged)).select(*LOAN_COLS, *DERIVED_LOAN_COLS)


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw reports into a merged table of raw reports."""
    batch = batch.where(is_first_of_month("snapshot_date")).select(*LOAN_COLS)
    if current is None:
        return merge_reports(batch)
    return merge_reports(current.select(*LOAN_COLS).unionByName(batch))


def label_def(dpd: int, mob: int) -> str:
    return f"{dpd}dpd_{mob}mob"


def label_store(merged_loans: DataFrame, dpd: int = 30, mob: int = LABEL_MOB) -> DataFrame:
    """Default label at exactly ``mob`` months on book: 1 when dpd >= threshold (NULL dpd is 0).

    Dated at the outcome month; a loan that cured by then is labelled 0.
    """
    return merged_loans.where(F.col("mob") == mob).select(
        "loan_id",
        "Customer_ID",
        F.when(F.col("dpd") >= dpd, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        F.lit(label_def(dpd, mob)).alias("label_def"),
        "snapshot_date",
    )


def cohort_bad_rate(labels: DataFrame, mob: int = 6) -> DataFrame:
    """Loans, bad loans and bad rate per outcome month, with its origination cohort."""
    return (
        labels.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("label").cast("long").alias("bad"),
        )
        .select(
            "snapshot_date",
            F.add_months("snapshot_date", -mob).alias("cohort_month"),
            "loans",
            "bad",
            (F.col("bad") / F.col("loans")).alias("bad_rate"),
        )
    )


def delinquency_transitions(merged_loans: DataFrame) -> DataFrame:
    """Roll rates: loans and balance by installments missed in one month and in the next.

    A report whose loan has none exactly one month later is in no pair.  ``rate`` is the share
    among all pairs of the month that start from the same number.
    """
    following = Window.partitionBy("loan_id").orderBy("snapshot_date")
    pairs = merged_loans.select(
        "snapshot_date",
        "balance",
        F.col("installments_missed").alias("from_missed"),
        F.lead("snapshot_date").over(following).alias("next_date"),
        F.lead("installments_missed").over(following).alias("to_missed"),
    ).where(F.col("next_date") == F.add_months("snapshot_date", 1))
    counts = pairs.groupBy("snapshot_date", "from_missed", "to_missed").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance")
    )
    start = Window.partitionBy("snapshot_date", "from_missed")
    return counts.withColumn("rate", F.col("loans") / F.sum("loans").over(start))


def label_revisions(loans: DataFrame, days: int = 7) -> DataFrame:
    """How labels known ``days`` days after each outcome month began differ from those of the whole feed.

    A label depends on its own month's reports only, so what was known then is the label
    store of the reports received by then.
    """
    known_by = (midnight_utc_seconds("snapshot_date") + days * SECONDS_PER_DAY) * 1_000_000
    known = label_store(upsert_loans(loans.where(F.unix_micros("received_at") <= known_by)))
    final = label_store(upsert_loans(loans))
    keys = ["loan_id", "snapshot_date"]
    both = known.select(*keys, F.col("label").alias("known")).join(
        final.select(*keys, F.col("label").alias("final")), keys, "full"
    )
    known_label, final_label = F.col("known"), F.col("final")
    return both.groupBy("snapshot_date").agg(
        F.count(known_label).alias("known_labels"),
        F.count(final_label).alias("final_labels"),
        F.count_if(known_label.isNull()).alias("added"),
        F.count_if(final_label.isNull()).alias("withdrawn"),
        F.count_if((known_label == 0) & (final_label == 1)).alias("to_bad"),
        F.count_if((known_label == 1) & (final_label == 0)).alias("to_good"),
        F.avg(known_label).alias("known_bad_rate"),
        F.avg(final_label).alias("final_bad_rate"),
    )


def vintage_curve(merged_loans: DataFrame, dpd: int = 30, started_before="2024-01-01") -> DataFrame:
    """Bad rate by month on book for loans started strictly before a cutoff."""
    bad = F.when(F.col("dpd") >= dpd, F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        merged_loans.where(F.col("loan_start_date") < F.lit(started_before).cast("date"))
        .groupBy("mob")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg(bad).alias("bad_rate"))
        .orderBy("mob")
    )


def final_outcomes(
    merged_loans: DataFrame, installment: int = 10, dpd: int = 30, started_before="2024-01-01"
) -> DataFrame:
    """Each loan's report at its last installment with its past-due flag, good loans included."""
    return merged_loans.where(
        (F.col("installment_num") == installment)
        & (F.col("loan_start_date") < F.lit(started_before).cast("date"))
    ).select(
        "loan_id",
        "Customer_ID",
        "loan_start_date",
        "snapshot_date",
        "dpd",
        F.when(F.col("dpd") >= dpd, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("dpd_flag"),
    )
