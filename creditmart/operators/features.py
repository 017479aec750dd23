"""Point-in-time feature store: profile joins, clickstream lookback and encodings.

Joins carry the month in the key (customer and month), so one plan builds
every month's features.  The clickstream lookback is an equi-join: each
origination key is expanded to its ``months`` prior months and joined on
(customer, month), which never lets the origination month's own activity in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.session import cut_lineage
from creditmart.sources.tables import FE_COLS

# 0/1 flags: the column read, the prefix of the flag names, the pattern that a value must match
# with the value in place of ``{}``, and the values.
FLAGS = [
    ("Occupation", "occupation", r"\A{}\z", [
        "Accountant", "Architect", "Developer", "Doctor", "Engineer",
        "Entrepreneur", "Journalist", "Lawyer", "Manager", "Mechanic",
        "Media_Manager", "Musician", "Scientist", "Teacher", "Writer",
    ]),
    ("Credit_Mix", "credit_mix", r"\A{}\z", ["Good", "Standard", "Bad"]),
    ("Payment_of_Min_Amount", "payment_of_min_amount", r"\A{}\z", ["Yes", "No", "NM"]),
    ("Payment_Behaviour", "spend", r"\A{}_spent", ["High", "Low"]),
    ("Payment_Behaviour", "payment", "{}_value", ["Small", "Medium", "Large"]),
]
FLAG_RULES = {f"{prefix}_{v.lower()}": (column, pattern.format(v)) for column, prefix, pattern, values in FLAGS for v in values}
FLAG_COLS = list(FLAG_RULES)

PII_COLS = ["Name", "SSN"]

ENGINEERED_COLS = ["num_fin_products", "emi_to_salary", "debt_to_salary"]


def clickstream_lookback(
    keys: DataFrame, clickstream: DataFrame, months: int = 3
) -> DataFrame:
    """Mean of each ``fe_i`` per (Customer_ID, snapshot_date) key over the ``months`` prior months.

    ``keys`` holds (Customer_ID, snapshot_date).  History rows are the silver
    clickstream with exact repeats removed; two different rows in one month
    both count.  Keys with no history get 0 months used and NULL means.
    """
    keys = keys.select("Customer_ID", "snapshot_date").where(F.col("Customer_ID").isNotNull()).distinct()
    history = by_customer_month(clickstream.select("Customer_ID", "snapshot_date", *FE_COLS)).distinct()
    expanded = keys.select(
        "Customer_ID",
        F.col("snapshot_date").alias("key_month"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(months)), lambda k: F.add_months("snapshot_date", -k))
        ).alias("snapshot_date"),
    )
    agg = (
        expanded.join(history, ["Customer_ID", "snapshot_date"], "inner")
        .groupBy("Customer_ID", "key_month")
        .agg(
            F.count(F.lit(1)).cast("int").alias("clickstream_months_used"),
            *[F.avg(F.col(c).cast("double")).alias(c) for c in FE_COLS],
        )
        .withColumnRenamed("key_month", "snapshot_date")
    )
    return keys.join(agg, ["Customer_ID", "snapshot_date"], "left").select(
        "Customer_ID",
        "snapshot_date",
        F.coalesce(F.col("clickstream_months_used"), F.lit(0)).cast("int").alias("clickstream_months_used"),
        *FE_COLS,
    )


def by_customer_month(rows: DataFrame) -> DataFrame:
    """Rows dealt out by customer and month, so that removing repeats and joins need no further shuffle."""
    return rows.repartition("Customer_ID", "snapshot_date")


def join_profile(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Attributes without personal data joined to financials on customer and month.

    Exact repeated rows are removed first so they cannot multiply feature rows;
    genuinely conflicting rows for one customer-month are kept.
    """
    attrs, fins = (by_customer_month(t).distinct() for t in (attributes.drop(*PII_COLS), financials))
    return attrs.join(fins, ["Customer_ID", "snapshot_date"], "inner")


def pattern_flags(rules: dict[str, tuple[str, str]]) -> list[Column]:
    """A 0/1 column for each name: whether the column matches the pattern.  Null gives 0."""
    return [F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("int").alias(name) for name, (column, pattern) in rules.items()]


def flagged_value(prefix: str) -> Column:
    """The rest of the name of the flag with this prefix that is 1, such as ``doctor``; ``none`` if all are 0."""
    names = [name for name in FLAG_COLS if name.startswith(f"{prefix}_")]
    return F.coalesce(*(F.when(F.col(name) == 1, name.removeprefix(f"{prefix}_")) for name in names), F.lit("none"))


def safe_ratio(num: str, den: str):
    """num / den when den is positive, else NULL."""
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def feature_store(
    merged_loans: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    clickstream: DataFrame,
    lookback: int = 3,
) -> DataFrame:
    """One feature row per originated loan (month on book 0), dated at origination.

    ``attributes``, ``financials`` and ``clickstream`` are silver tables;
    ``merged_loans`` is the merged loan table.  Clickstream means use only the
    ``lookback`` months before origination; no history gives 0 months used,
    ``has_clickstream_history`` false and ``fe_*`` 0.
    """
    profile = join_profile(attributes, financials)
    # Stored, as they are read twice and merging the loan feed is most of the work.
    originations = cut_lineage(
        merged_loans.where((F.col("mob") == 0) & F.col("Customer_ID").isNotNull()).select("loan_id", "Customer_ID", "snapshot_date")
    )
    history = clickstream_lookback(originations, clickstream, lookback)
    # Stored before the loans join it: Spark splits a customer with very many loans only where
    # both sides of a join come straight from a shuffle.
    monthly = cut_lineage(profile.join(history, ["Customer_ID", "snapshot_date"], "left"))
    with_hist = originations.join(monthly, ["Customer_ID", "snapshot_date"], "inner")
    fin_cols = [c for c in financials.columns if c not in ("Customer_ID", "snapshot_date")]
    months_used = F.coalesce(F.col("clickstream_months_used"), F.lit(0)).cast("int")
    return with_hist.select(
        "Customer_ID",
        "Age",
        "Occupation",
        "snapshot_date",
        *fin_cols,
        "loan_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in FE_COLS],
        months_used.alias("clickstream_months_used"),
        (months_used > 0).alias("has_clickstream_history"),
        (F.col("Num_Bank_Accounts") + F.col("Num_Credit_Card") + F.col("Num_of_Loan")).cast("int").alias(
            "num_fin_products"
        ),
        safe_ratio("Total_EMI_per_month", "Monthly_Inhand_Salary").cast("double").alias("emi_to_salary"),
        safe_ratio("Outstanding_Debt", "Monthly_Inhand_Salary").cast("double").alias("debt_to_salary"),
        *pattern_flags(FLAG_RULES),
    )
