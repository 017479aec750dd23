"""Reference SQL (DuckDB dialect) for the model-registry and training-data jobs.

Each constant states, over the raw input tables registered as views under
their own names, what the job of the same name returns.
"""

from creditmart.plans.etl_sql import LABEL_STORE, LOAN_SNAPSHOT_UPSERT, SILVER_ATTRIBUTES, SILVER_CLICKSTREAM, SILVER_FINANCIALS

FAMILY_CHOICE = """
SELECT model_version, run_date, greatest(val_auc_logistic, val_auc_trees) AS best_val_auc,
       CASE WHEN val_auc_logistic >= greatest(val_auc_logistic, val_auc_trees) - 0.05
            THEN 'logistic_regression' ELSE 'boosted_trees' END AS chosen,
       val_auc_trees - val_auc_logistic AS trees_lead
FROM model_registry
"""

FAMILY_LEAD = """
SELECT count(*) AS runs,
       count(*) FILTER (WHERE val_auc_trees - val_auc_logistic > 0) AS runs_led,
       max(val_auc_trees - val_auc_logistic) AS max_lead,
       arg_min(run_date, struct_pack(l := -(val_auc_trees - val_auc_logistic), d := run_date)) AS max_lead_run_date,
       count(*) FILTER (WHERE val_auc_trees - val_auc_logistic > 0.05) AS trees_chosen
FROM model_registry
"""

PROMOTION_TIMELINE = """
SELECT run_date, challenger, challenger_test_auc, champion_test_auc, promoted,
       CASE WHEN promoted AND champion_test_auc IS NULL THEN 'first model'
            WHEN promoted THEN 'promoted' END AS tag
FROM (SELECT DISTINCT * FROM promotion_log)
"""

PROMOTION_REPLAY = """
WITH runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date
                                 ORDER BY challenger_test_auc DESC, challenger DESC,
                                          champion_test_auc DESC NULLS LAST, promoted DESC) AS rn
    FROM (SELECT DISTINCT * FROM promotion_log))
  WHERE rn = 1
), decided AS (
  SELECT *, (row_number() OVER (ORDER BY run_date) = 1 OR champion_test_auc IS NULL
             OR round(challenger_test_auc - champion_test_auc, 4) >= 0.02) AS should_promote
  FROM runs
)
SELECT run_date, challenger, should_promote, promoted AS logged_promoted,
       last(CASE WHEN should_promote THEN challenger END IGNORE NULLS)
         OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS champion_after
FROM decided
"""

CHAMPION_AS_OF = """
WITH months AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot_date
)
SELECT m.snapshot_date,
       (SELECT arg_max(p.challenger, struct_pack(d := p.run_date, c := p.challenger))
        FROM promotion_log p WHERE p.promoted AND p.run_date <= m.snapshot_date) AS model_version
FROM months m
"""

TOP_COEFFICIENTS = """
SELECT model_version, CAST(rank AS INTEGER) AS rank, feature, coefficient FROM (
  SELECT model_version, feature, coefficient,
         row_number() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, feature ASC) AS rank
  FROM (SELECT DISTINCT * FROM model_coefficients))
WHERE rank <= 10
"""

SPLIT_CALENDAR = """
SELECT run_date,
       CAST(run_date - INTERVAL 8 MONTH AS DATE) AS train_end,
       CAST(run_date - INTERVAL 7 MONTH AS DATE) AS val_start,
       CAST(run_date - INTERVAL 6 MONTH AS DATE) AS test_start,
       CAST(run_date - INTERVAL 6 MONTH AS DATE) AS latest
FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-09-01',
                                          CAST(date_trunc('month', (SELECT max(snapshot_date) FROM loan_daily)) AS TIMESTAMP),
                                          INTERVAL 1 MONTH)) AS DATE) AS run_date)
"""

_FE = [f"fe_{i}" for i in range(1, 21)]
_OCC = ["Accountant", "Architect", "Developer", "Doctor", "Engineer", "Entrepreneur", "Journalist", "Lawyer",
        "Manager", "Mechanic", "Media_Manager", "Musician", "Scientist", "Teacher", "Writer"]
_FLAGS = (
    [f"CAST(Occupation IS NOT DISTINCT FROM '{v}' AS INTEGER) AS occupation_{v.lower()}" for v in _OCC]
    + [f"CAST(Credit_Mix IS NOT DISTINCT FROM '{v}' AS INTEGER) AS credit_mix_{v.lower()}" for v in ("Good", "Standard", "Bad")]
    + [f"CAST(Payment_of_Min_Amount IS NOT DISTINCT FROM '{v}' AS INTEGER) AS payment_of_min_amount_{v.lower()}" for v in ("Yes", "No", "NM")]
    + [f"CAST(coalesce(starts_with(Payment_Behaviour, '{v}_spent'), false) AS INTEGER) AS spend_{v.lower()}" for v in ("High", "Low")]
    + [f"CAST(coalesce(contains(Payment_Behaviour, '{v}_value'), false) AS INTEGER) AS payment_{v.lower()}" for v in ("Small", "Medium", "Large")]
)

# The feature store: one row per originated loan and distinct profile row.
FEATURE_STORE = f"""
WITH u AS ({LOAN_SNAPSHOT_UPSERT}),
orig AS (SELECT loan_id, Customer_ID, snapshot_date FROM u WHERE mob = 0 AND Customer_ID IS NOT NULL),
attrs AS (SELECT DISTINCT Customer_ID, Age, Occupation, snapshot_date FROM ({SILVER_ATTRIBUTES})),
fins AS (SELECT DISTINCT * FROM ({SILVER_FINANCIALS})),
keys AS (SELECT DISTINCT Customer_ID, snapshot_date FROM orig),
clicks AS (SELECT DISTINCT * FROM ({SILVER_CLICKSTREAM})),
hist AS (
  SELECT k.Customer_ID, k.snapshot_date, count(c.Customer_ID) AS n,
         {", ".join(f"avg(c.{f}) AS {f}" for f in _FE)}
  FROM keys k LEFT JOIN clicks c
    ON c.Customer_ID = k.Customer_ID
   AND c.snapshot_date >= CAST(k.snapshot_date - INTERVAL 3 MONTH AS DATE)
   AND c.snapshot_date <= CAST(k.snapshot_date - INTERVAL 1 MONTH AS DATE)
  GROUP BY ALL
),
base AS (
  SELECT a.Customer_ID, a.Age, a.Occupation, a.snapshot_date,
         f.* EXCLUDE (Customer_ID, snapshot_date), o.loan_id,
         {", ".join(f"coalesce(h.{f}, 0.0) AS {f}" for f in _FE)},
         CAST(coalesce(h.n, 0) AS INTEGER) AS clickstream_months_used,
         coalesce(h.n, 0) > 0 AS has_clickstream_history
  FROM attrs a
  JOIN fins f ON f.Customer_ID = a.Customer_ID AND f.snapshot_date = a.snapshot_date
  JOIN orig o ON o.Customer_ID = a.Customer_ID AND o.snapshot_date = a.snapshot_date
  LEFT JOIN hist h ON h.Customer_ID = a.Customer_ID AND h.snapshot_date = a.snapshot_date
)
SELECT *,
       CAST(Num_Bank_Accounts + Num_Credit_Card + Num_of_Loan AS INTEGER) AS num_fin_products,
       CASE WHEN Monthly_Inhand_Salary > 0 THEN Total_EMI_per_month / Monthly_Inhand_Salary END AS emi_to_salary,
       CASE WHEN Monthly_Inhand_Salary > 0 THEN Outstanding_Debt / Monthly_Inhand_Salary END AS debt_to_salary,
       {", ".join(_FLAGS)}
FROM base
"""

TRAINING_SET_2024_06_01 = f"""
WITH f AS ({FEATURE_STORE}), l AS ({LABEL_STORE})
SELECT f.*, l.label, l.snapshot_date AS label_date
FROM f JOIN l ON f.loan_id = l.loan_id
WHERE l.snapshot_date <= DATE '2024-06-01' AND f.snapshot_date <= DATE '2023-12-01'
"""

COHORT_PROFILE = f"""
SELECT snapshot_date, count(*) AS loans, avg(label) AS bad_rate,
       avg(CAST(has_clickstream_history AS DOUBLE)) AS history_share
FROM ({TRAINING_SET_2024_06_01}) GROUP BY snapshot_date
"""

TEMPORAL_SPLIT = f"""
SELECT loan_id, snapshot_date, label,
       CASE WHEN snapshot_date >= DATE '2023-12-01' THEN 'test'
            WHEN snapshot_date >= DATE '2023-11-01' THEN 'validation'
            WHEN snapshot_date <= DATE '2023-10-01' THEN 'train' END AS split
FROM ({TRAINING_SET_2024_06_01})
"""

DESCRIBE_INPUTS = [
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
    "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Age", "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
    "num_fin_products", "emi_to_salary", "debt_to_salary",
] + _FE

DESCRIBE_FEATURES = f"WITH t AS ({TRAINING_SET_2024_06_01} AND f.snapshot_date <= DATE '2023-10-01')\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
        CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
        quantile_cont({c}, 0.01) AS p01, quantile_cont({c}, 0.05) AS p05, quantile_cont({c}, 0.5) AS p50,
        quantile_cont({c}, 0.95) AS p95, quantile_cont({c}, 0.99) AS p99 FROM t"""
    for c in DESCRIBE_INPUTS
)

_FLAG_INPUTS = [
    "credit_mix_good", "credit_mix_standard", "credit_mix_bad", "payment_of_min_amount_yes",
    "payment_of_min_amount_no", "payment_of_min_amount_nm", "spend_high", "spend_low",
    "payment_small", "payment_medium", "payment_large",
]


def _fit_numeric(c: str) -> str:
    clip = f"(CASE WHEN t.{c} IS NULL THEN NULL ELSE least(greatest(t.{c}, s1.lo), s1.hi) END)"
    return f"""SELECT '{c}' AS feature, s1.lo AS lower, s1.hi AS upper, s2.med AS median, s3.m AS mean,
        CASE WHEN s3.sd = 0 THEN 1.0 ELSE s3.sd END AS scale
    FROM (SELECT quantile_cont({c}, 0.01) AS lo, quantile_cont({c}, 0.99) AS hi FROM t) s1,
         (SELECT quantile_cont({clip}, 0.5) AS med FROM t, (SELECT quantile_cont({c}, 0.01) AS lo,
                 quantile_cont({c}, 0.99) AS hi FROM t) s1) s2,
         (SELECT avg(coalesce({clip}, s2.med)) AS m, stddev_pop(coalesce({clip}, s2.med)) AS sd
          FROM t, (SELECT quantile_cont({c}, 0.01) AS lo, quantile_cont({c}, 0.99) AS hi FROM t) s1,
               (SELECT quantile_cont({c}, 0.5) AS med FROM t) s2) s3"""


def _fit_flag(c: str) -> str:
    return f"""SELECT '{c}' AS feature, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper,
        CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, 0.0 AS mean, 1.0 AS scale FROM t"""


# Caps, medians and standardisation of the 51 default inputs over the train rows of run 2024-06-01.
PREPROCESSOR_FIT = (
    f"WITH t AS ({TRAINING_SET_2024_06_01} AND f.snapshot_date <= DATE '2023-10-01')\n"
    + " UNION ALL ".join([_fit_numeric(c) for c in DESCRIBE_INPUTS] + [_fit_flag(c) for c in _FLAG_INPUTS])
)
