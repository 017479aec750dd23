"""Declared schemas of the input feeds and model tables, and their readers.

Every feed is read with its declared schema, never by inference, so that no
month can arrive with a different type.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FE_COLS = [f"fe_{i}" for i in range(1, 21)]

LOAN_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("loan_start_date", T.DateType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("installment_num", T.IntegerType()),
        T.StructField("loan_amt", T.DoubleType()),
        T.StructField("due_amt", T.DoubleType()),
        T.StructField("paid_amt", T.DoubleType()),
        T.StructField("overdue_amt", T.DoubleType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Age", T.StringType()),
        T.StructField("SSN", T.StringType()),
        T.StructField("Occupation", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

FINANCIAL_TEXT_COLS = [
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
]

FINANCIALS_SCHEMA = T.StructType(
    [T.StructField("Customer_ID", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in FINANCIAL_TEXT_COLS]
    + [T.StructField("snapshot_date", T.DateType())]
)

CLICKSTREAM_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in FE_COLS]
    + [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("train_end", T.DateType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("val_auc", T.DoubleType()),
        T.StructField("val_auc_logistic", T.DoubleType()),
        T.StructField("val_auc_trees", T.DoubleType()),
        T.StructField("test_auc", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("train_bad_rate", T.DoubleType()),
        T.StructField("feature_cols", T.ArrayType(T.StringType())),
    ]
)

COEFFICIENTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

PROMOTION_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("challenger", T.StringType()),
        T.StructField("challenger_test_auc", T.DoubleType()),
        T.StructField("champion_test_auc", T.DoubleType()),
        T.StructField("promoted", T.BooleanType()),
    ]
)

TREE_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("tree_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)

SCHEMAS = {
    "loan_daily": LOAN_SCHEMA,
    "attributes": ATTRIBUTES_SCHEMA,
    "financials": FINANCIALS_SCHEMA,
    "clickstream": CLICKSTREAM_SCHEMA,
    "model_registry": REGISTRY_SCHEMA,
    "model_coefficients": COEFFICIENTS_SCHEMA,
    "promotion_log": PROMOTION_SCHEMA,
    "tree_nodes": TREE_SCHEMA,
}

FEEDS = ["loan_daily", "attributes", "financials", "clickstream"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass
class Inputs:
    """The seven input tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def loans(self) -> DataFrame:
        return self.table("loan_daily")

    @property
    def attributes(self) -> DataFrame:
        return self.table("attributes")

    @property
    def financials(self) -> DataFrame:
        return self.table("financials")

    @property
    def clickstream(self) -> DataFrame:
        return self.table("clickstream")

    @property
    def registry(self) -> DataFrame:
        return self.table("model_registry")

    @property
    def coefficients(self) -> DataFrame:
        # Rows equal in (model_version, feature) are copies of one another.
        return self.table("model_coefficients").dropDuplicates(["model_version", "feature"])

    @property
    def promotions(self) -> DataFrame:
        return self.table("promotion_log")
