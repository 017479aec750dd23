"""Reference SQL (DuckDB dialect) for the feed-to-store jobs.

Each constant states, over the raw input tables registered as views under
their own names, what the job of the same name in ``creditmart.plans.etl``
returns.  The tests run both and compare.
"""

# Silver loan columns over the first-of-month rows of the feed, repeats kept.
SILVER_LOANS = """
WITH f AS (
  SELECT loan_id, Customer_ID, loan_start_date,
         coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
         coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt,
         coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
         coalesce(balance, 0) AS balance, snapshot_date, received_at
  FROM loan_daily WHERE day(snapshot_date) = 1
), m AS (
  SELECT *, installment_num AS mob,
         CASE WHEN due_amt > 0 THEN
           CAST((CAST(round(overdue_amt * 100) AS BIGINT) + CAST(round(due_amt * 100) AS BIGINT) - 1)
                // CAST(round(due_amt * 100) AS BIGINT) AS INTEGER)
         ELSE 0 END AS installments_missed
  FROM f
), d AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM m
)
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, received_at, mob, installments_missed, first_missed_date,
       CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS INTEGER) AS dpd
FROM d
"""

# One current report per loan and month, then the silver columns.
LOAN_SNAPSHOT_UPSERT = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id, snapshot_date
    ORDER BY received_at DESC NULLS LAST, overdue_amt DESC NULLS LAST, loan_id DESC NULLS LAST,
             Customer_ID DESC NULLS LAST, loan_start_date DESC NULLS LAST, tenure DESC NULLS LAST,
             installment_num DESC NULLS LAST, loan_amt DESC NULLS LAST, due_amt DESC NULLS LAST,
             paid_amt DESC NULLS LAST, balance DESC NULLS LAST) AS rn
  FROM loan_daily WHERE day(snapshot_date) = 1
), f AS (
  SELECT loan_id, Customer_ID, loan_start_date,
         coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
         coalesce(loan_amt, 0) AS loan_amt, coalesce(due_amt, 0) AS due_amt,
         coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
         coalesce(balance, 0) AS balance, snapshot_date, received_at
  FROM r WHERE rn = 1
), m AS (
  SELECT *, installment_num AS mob,
         CASE WHEN due_amt > 0 THEN
           CAST((CAST(round(overdue_amt * 100) AS BIGINT) + CAST(round(due_amt * 100) AS BIGINT) - 1)
                // CAST(round(due_amt * 100) AS BIGINT) AS INTEGER)
         ELSE 0 END AS installments_missed
  FROM f
), d AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM m
)
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, received_at, mob, installments_missed, first_missed_date,
       CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS INTEGER) AS dpd
FROM d
"""

LABEL_STORE = f"""
WITH u AS ({LOAN_SNAPSHOT_UPSERT})
SELECT loan_id, Customer_ID, CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM u WHERE mob = 6
"""

COHORT_BAD_RATE_M6 = f"""
WITH l AS ({LABEL_STORE})
SELECT snapshot_date, CAST(snapshot_date - INTERVAL 6 MONTH AS DATE) AS cohort_month,
       count(*) AS loans, CAST(sum(label) AS BIGINT) AS bad, sum(label) / count(*) AS bad_rate
FROM l GROUP BY snapshot_date
"""

VINTAGE_CURVE = f"""
WITH u AS ({LOAN_SNAPSHOT_UPSERT})
SELECT mob, count(*) AS loans, avg(CASE WHEN dpd >= 30 THEN 1.0 ELSE 0.0 END) AS bad_rate
FROM u WHERE loan_start_date < DATE '2024-01-01' GROUP BY mob
"""

FINAL_OUTCOMES = f"""
WITH u AS ({LOAN_SNAPSHOT_UPSERT})
SELECT loan_id, Customer_ID, loan_start_date, snapshot_date, dpd,
       CAST(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS INTEGER) AS dpd_flag
FROM u WHERE installment_num = 10 AND loan_start_date < DATE '2024-01-01'
"""

SILVER_ATTRIBUTES = """
SELECT Customer_ID, Name,
       CASE WHEN TRY_CAST(regexp_extract(Age, '([0-9]+)', 1) AS INTEGER) BETWEEN 18 AND 100
            THEN TRY_CAST(regexp_extract(Age, '([0-9]+)', 1) AS INTEGER) END AS Age,
       SSN,
       CASE WHEN regexp_matches(Occupation, '^_+$') THEN 'Unknown' ELSE Occupation END AS Occupation,
       snapshot_date
FROM attributes
"""


def _num(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) "
        f"WHEN regexp_matches({c}, '^__.*__$') THEN NULL "
        f"ELSE TRY_CAST(nullif(regexp_extract({c}, '(-?[0-9]+[.]?[0-9]*)', 1), '') AS DOUBLE) END)"
    )


def _int(c: str) -> str:
    return f"TRY_CAST(trunc({_num(c)}) AS INTEGER)"


def _rng(e: str, lo, hi) -> str:
    return f"(CASE WHEN {e} BETWEEN {lo} AND {hi} THEN {e} END)"


SILVER_FINANCIALS = f"""
SELECT Customer_ID,
  {_num('Annual_Income')} AS Annual_Income,
  {_num('Monthly_Inhand_Salary')} AS Monthly_Inhand_Salary,
  {_rng(_int('Num_Bank_Accounts'), 0, 10)} AS Num_Bank_Accounts,
  {_rng(_int('Num_Credit_Card'), 0, 10)} AS Num_Credit_Card,
  {_rng(_int('Interest_Rate'), 0, 40)} AS Interest_Rate,
  CAST(CASE WHEN Type_of_Loan IS NULL OR trim(Type_of_Loan) = '' THEN 0
       ELSE len(regexp_split_to_array(Type_of_Loan, ',\\s*(and\\s+)?|\\s+and\\s+')) END AS INTEGER) AS Num_of_Loan,
  Type_of_Loan,
  {_int('Delay_from_due_date')} AS Delay_from_due_date,
  {_rng(_int('Num_of_Delayed_Payment'), 0, 30)} AS Num_of_Delayed_Payment,
  {_num('Changed_Credit_Limit')} AS Changed_Credit_Limit,
  {_rng(_num('Num_Credit_Inquiries'), 0, 30)} AS Num_Credit_Inquiries,
  Credit_Mix,
  {_num('Outstanding_Debt')} AS Outstanding_Debt,
  {_num('Credit_Utilization_Ratio')} AS Credit_Utilization_Ratio,
  TRY_CAST(nullif(regexp_extract(Credit_History_Age, '([0-9]+) Years', 1), '') AS INTEGER)
    + TRY_CAST(nullif(regexp_extract(Credit_History_Age, 'and ([0-9]+) Months', 1), '') AS INTEGER) / 12.0
    AS Credit_History_Age,
  Payment_of_Min_Amount,
  {_rng(_num('Total_EMI_per_month'), 0, 2000)} AS Total_EMI_per_month,
  {_num('Amount_invested_monthly')} AS Amount_invested_monthly,
  CASE WHEN Payment_Behaviour = '!@9#%8' THEN 'Unknown' ELSE Payment_Behaviour END AS Payment_Behaviour,
  {_num('Monthly_Balance')} AS Monthly_Balance,
  snapshot_date
FROM financials
"""

SILVER_CLICKSTREAM = "SELECT Customer_ID, snapshot_date, " + ", ".join(
    f"TRY_CAST(fe_{i} AS INTEGER) AS fe_{i}" for i in range(1, 21)
) + " FROM clickstream"

CLICKSTREAM_LOOKBACK = f"""
WITH u AS ({LOAN_SNAPSHOT_UPSERT}),
k AS (SELECT DISTINCT Customer_ID, snapshot_date FROM u WHERE mob = 0 AND Customer_ID IS NOT NULL),
c AS (SELECT DISTINCT * FROM ({SILVER_CLICKSTREAM})),
h AS (
  SELECT k.Customer_ID, k.snapshot_date, count(c.Customer_ID) AS n,
         {", ".join(f"avg(c.fe_{i}) AS fe_{i}" for i in range(1, 21))}
  FROM k LEFT JOIN c
    ON c.Customer_ID = k.Customer_ID
   AND c.snapshot_date >= CAST(k.snapshot_date - INTERVAL 3 MONTH AS DATE)
   AND c.snapshot_date <= CAST(k.snapshot_date - INTERVAL 1 MONTH AS DATE)
  GROUP BY k.Customer_ID, k.snapshot_date
)
SELECT Customer_ID, snapshot_date, CAST(n AS INTEGER) AS clickstream_months_used,
       {", ".join(f"fe_{i}" for i in range(1, 21))}
FROM h
"""

LOAN_FEED_QUALITY = """
WITH base AS (
  SELECT *, date_trunc('month', snapshot_date) AS month FROM loan_daily
), dist AS (
  SELECT loan_id, snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM loan_daily)
  GROUP BY loan_id, snapshot_date
), per_month AS (
  SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
         sum(n) AS distinct_rows, count(*) FILTER (WHERE n >= 2) AS restated_keys
  FROM dist GROUP BY 1
)
SELECT CAST(b.month AS DATE) AS month, count(*) AS rows,
       count(*) - any_value(p.distinct_rows) AS exact_repeats,
       any_value(p.restated_keys) AS restated_keys,
       count(*) FILTER (WHERE day(snapshot_date) <> 1) AS off_month_rows,
       count(*) FILTER (WHERE Customer_ID IS NULL) AS null_customer,
       count(*) FILTER (WHERE installment_num IS NULL OR loan_amt IS NULL OR due_amt IS NULL
                         OR paid_amt IS NULL OR overdue_amt IS NULL OR balance IS NULL) AS null_amounts,
       count(*) FILTER (WHERE epoch(received_at) > (epoch(CAST(snapshot_date AS TIMESTAMP)) + 7 * 86400)) AS late_rows
FROM base b JOIN per_month p ON p.month = CAST(b.month AS DATE)
GROUP BY 1
"""


def _key_quality(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, snapshot_date, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE rows >= 2 AND d = 1) AS repeated_keys,
       count(*) FILTER (WHERE d >= 2) AS conflicting_keys
FROM (
  SELECT Customer_ID, snapshot_date, sum(n) AS rows, count(*) AS d
  FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
  GROUP BY Customer_ID, snapshot_date
) GROUP BY snapshot_date
"""


PROFILE_KEY_QUALITY = " UNION ALL ".join(
    _key_quality(t) for t in ("attributes", "financials", "clickstream")
)

TABLE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT snapshot_date) AS months,
        min(snapshot_date) AS first_month, max(snapshot_date) AS last_month,
        CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"""
    for t in ("loan_daily", "attributes", "financials", "clickstream")
)

MONTH_SPINE = """
SELECT CAST(d AS DATE) AS snapshot_date
FROM (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM loan_daily),
     LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                             CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS d)
"""

# Pairs of reports of one loan a month apart.
DELINQUENCY_TRANSITIONS = f"""
WITH merged AS ({LOAN_SNAPSHOT_UPSERT}), pairs AS (
  SELECT a.snapshot_date, a.installments_missed AS from_missed, b.installments_missed AS to_missed, a.balance
  FROM merged a JOIN merged b ON b.loan_id = a.loan_id AND b.snapshot_date = CAST(a.snapshot_date + INTERVAL 1 MONTH AS DATE)
)
SELECT snapshot_date, from_missed, to_missed, count(*) AS loans, sum(balance) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_missed) AS rate
FROM pairs GROUP BY snapshot_date, from_missed, to_missed
"""

_KNOWN_REPORTS = """(SELECT * FROM loan_daily
  WHERE epoch_us(received_at) <= epoch_us(CAST(snapshot_date AS TIMESTAMP) + INTERVAL 7 DAY))"""

# Labels from the reports received within a week of the outcome month's start, against all.
LABEL_REVISIONS = f"""
WITH known AS ({LABEL_STORE.replace("FROM loan_daily", "FROM " + _KNOWN_REPORTS)}), final AS ({LABEL_STORE})
SELECT snapshot_date, count(k.label) AS known_labels, count(f.label) AS final_labels,
       count(*) FILTER (WHERE k.label IS NULL) AS added, count(*) FILTER (WHERE f.label IS NULL) AS withdrawn,
       count(*) FILTER (WHERE k.label = 0 AND f.label = 1) AS to_bad,
       count(*) FILTER (WHERE k.label = 1 AND f.label = 0) AS to_good,
       avg(k.label) AS known_bad_rate, avg(f.label) AS final_bad_rate
FROM known k FULL JOIN final f USING (loan_id, snapshot_date) GROUP BY snapshot_date
"""
