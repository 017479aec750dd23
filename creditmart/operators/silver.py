"""Silver cleaning of the four feeds: typed, parsed, range-checked columns.

Each cleaner is a single projection over the raw rows (repeats kept), so the
whole month range is cleaned in one map-only stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions.dates import is_first_of_month
from creditmart.functions.text import (
    count_list_items,
    duration_years,
    extract_digits,
    null_outside,
    parse_number,
    replace_placeholder,
    truncate_to_int,
)
from creditmart.sources.tables import FE_COLS

# Loan columns whose NULLs become 0 in silver.
LOAN_FILL_COLS = [
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
]
LOAN_COLS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
    "received_at",
]
DERIVED_LOAN_COLS = ["mob", "installments_missed", "first_missed_date", "dpd"]

# Inclusive plausibility range of applicant age.
AGE_RANGE = (18, 100)

# Financial columns parsed from text: 32-bit integers (truncated toward zero) and doubles.
FIN_INT_COLS = [
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
]
FIN_DOUBLE_COLS = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
]
# Inclusive valid ranges; values outside become NULL.
FIN_RANGES = {
    "Num_Bank_Accounts": (0, 10),
    "Num_Credit_Card": (0, 10),
    "Interest_Rate": (0, 40),
    "Num_of_Delayed_Payment": (0, 30),
    "Num_Credit_Inquiries": (0, 30),
    "Total_EMI_per_month": (0, 2000),
}
FIN_COLUMN_ORDER = [
    "Customer_ID",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Type_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age",
    "Payment_of_Min_Amount",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
    "snapshot_date",
]
# Placeholder written by the feed for an unknown payment behaviour.
PAYMENT_BEHAVIOUR_PLACEHOLDER = "!@9#%8"


def fill_zero(c: str):
    """NULL (and NaN for amounts) become 0, keeping the column type."""
    col = F.col(c)
    if c in ("tenure", "installment_num"):
        return F.coalesce(col, F.lit(0))
    return F.coalesce(F.nanvl(col, F.lit(None).cast("double")), F.lit(0.0))


def _whole_cents(c: str):
    return F.round(F.col(c) * 100).cast("long")


def installments_missed(overdue="overdue_amt", due="due_amt"):
    """ceil(overdue / due) on whole cents when ``due`` > 0, else 0.

    Dividing whole cents keeps 300.30 over 100.10 at exactly 3, where a
    floating-point ratio would round up to 4.
    """
    o = _whole_cents(overdue)
    d = _whole_cents(due)
    # Exact ceiling division: o = q*d + r with 0 <= r < d, ceil = q + (r > 0).
    r = F.pmod(o, d)
    q = ((o - r) / d).cast("long")
    ceil = q + F.when(r > 0, F.lit(1)).otherwise(F.lit(0))
    return F.when((F.col(due) > 0) & (d > 0), ceil.cast("int")).otherwise(F.lit(0))


def delinquency_columns(df: DataFrame) -> DataFrame:
    """Add months on book, missed installments, first missed date and days past due."""
    first_missed = F.when(
        F.col("installments_missed") > 0,
        F.add_months("snapshot_date", -F.col("installments_missed")),
    )
    dpd = F.when(
        F.col("overdue_amt") > 0, F.datediff("snapshot_date", "first_missed_date")
    ).otherwise(F.lit(0))
    return (
        df.withColumn("mob", F.col("installment_num").cast("int"))
        .withColumn("installments_missed", installments_missed())
        .withColumn("first_missed_date", first_missed)
        .withColumn("dpd", dpd.cast("int"))
    )


def fill_loan_columns(df: DataFrame) -> DataFrame:
    """NULL counts and amounts become 0 (a NULL installment therefore reads as month 0)."""
    return df.select(
        *[fill_zero(c).alias(c) if c in LOAN_FILL_COLS else F.col(c) for c in LOAN_COLS],
        *[c for c in df.columns if c not in LOAN_COLS],
    )


def silver_loans(loans: DataFrame) -> DataFrame:
    """Typed loan snapshots with delinquency columns; only first-of-month rows, repeats kept."""
    df = loans.where(is_first_of_month("snapshot_date"))
    return delinquency_columns(fill_loan_columns(df)).select(*LOAN_COLS, *DERIVED_LOAN_COLS)


def silver_attributes(attributes: DataFrame) -> DataFrame:
    """Numeric age within 18-100, underscore-only occupations marked Unknown; personal data kept."""
    return attributes.select(
        F.col("Customer_ID").cast("string"),
        F.col("Name").cast("string"),
        null_outside(extract_digits("Age"), *AGE_RANGE).cast("int").alias("Age"),
        F.col("SSN").cast("string"),
        replace_placeholder("Occupation", pattern=r"\A_+\z").alias("Occupation"),
        F.col("snapshot_date").cast("date"),
    )


def silver_financials(financials: DataFrame) -> DataFrame:
    """Numbers parsed from text, ranges enforced, loan count and credit-history years derived.

    Parsing and range checks are two projections, so each text column is
    parsed once even though the range check reads the parsed value twice.
    """
    parsed = financials.select(
        *[F.col(c) for c in FIN_COLUMN_ORDER if c not in FIN_INT_COLS + FIN_DOUBLE_COLS],
        *[truncate_to_int(parse_number(c)).alias(c) for c in FIN_INT_COLS],
        *[parse_number(c).alias(c) for c in FIN_DOUBLE_COLS],
    )
    out = []
    for c in FIN_COLUMN_ORDER:
        e = F.col(c)
        if c in FIN_RANGES:
            e = null_outside(c, *FIN_RANGES[c])
        if c == "Num_of_Loan":
            e = count_list_items("Type_of_Loan")
        elif c == "Credit_History_Age":
            e = duration_years(c)
        elif c == "Payment_Behaviour":
            e = replace_placeholder(c, equals=PAYMENT_BEHAVIOUR_PLACEHOLDER)
        if c in FIN_INT_COLS or c == "Num_of_Loan":
            e = e.cast("int")
        elif c in FIN_DOUBLE_COLS or c == "Credit_History_Age":
            e = e.cast("double")
        elif c == "snapshot_date":
            e = e.cast("date")
        else:
            e = e.cast("string")
        out.append(e.alias(c))
    return parsed.select(*out)


def silver_clickstream(clickstream: DataFrame) -> DataFrame:
    """Twenty activity counts as 32-bit integers (out-of-range values become NULL)."""
    return clickstream.select(
        F.col("Customer_ID").cast("string"),
        F.col("snapshot_date").cast("date"),
        *[F.col(c).try_cast("int").alias(c) for c in FE_COLS],
    )
