"""Reference SQL (DuckDB dialect) for the scoring and cohort-performance jobs.

The model inputs are looked up in long form: every feature row is joined to
its champion's coefficient rows and the feature value is picked by name, the
opposite of the projection the Spark jobs compile, so the two are independent.
"""

from creditmart.plans.etl_sql import LABEL_STORE
from creditmart.plans.modeling_sql import DESCRIBE_INPUTS, FEATURE_STORE

_FLAG_NAMES = [
    "credit_mix_good", "credit_mix_standard", "credit_mix_bad", "payment_of_min_amount_yes",
    "payment_of_min_amount_no", "payment_of_min_amount_nm", "spend_high", "spend_low",
    "payment_small", "payment_medium", "payment_large",
] + [f"occupation_{o}" for o in (
    "accountant", "architect", "developer", "doctor", "engineer", "entrepreneur", "journalist", "lawyer",
    "manager", "mechanic", "media_manager", "musician", "scientist", "teacher", "writer")]

_VALUES = ", ".join(
    f"('{c}', CAST({c} AS DOUBLE))" for c in DESCRIBE_INPUTS + _FLAG_NAMES
)

CHAMPION_BY_MONTH = """
SELECT m.d AS snapshot_date,
       (SELECT arg_max(p.challenger, struct_pack(r := p.run_date, c := p.challenger))
        FROM promotion_log p WHERE p.promoted AND p.run_date <= m.d) AS model_version
FROM (SELECT DISTINCT snapshot_date AS d FROM loan_daily WHERE day(snapshot_date) = 1) m
"""

BATCH_SCORING = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM ({FEATURE_STORE})),
champ AS ({CHAMPION_BY_MONTH}),
scored_rows AS (SELECT f.*, c.model_version FROM f JOIN champ c USING (snapshot_date) WHERE c.model_version IS NOT NULL),
vals AS (SELECT rid, v.name, v.value FROM scored_rows, LATERAL (VALUES {_VALUES}) v(name, value)),
coef AS (SELECT DISTINCT * FROM model_coefficients),
terms AS (
  SELECT s.rid, c.coefficient * (
           (CASE WHEN v.value IS NULL THEN c.median
                 WHEN c.upper IS NOT NULL AND greatest(v.value, coalesce(c.lower, v.value)) > c.upper THEN c.upper
                 ELSE greatest(v.value, coalesce(c.lower, v.value)) END)
           - c.mean) / c.scale AS term
  FROM scored_rows s JOIN coef c ON c.model_version = s.model_version
  LEFT JOIN vals v ON v.rid = s.rid AND v.name = c.feature
)
SELECT s.loan_id, s.Customer_ID, s.snapshot_date, s.model_version,
       1.0 / (1.0 + exp(-(r.intercept + coalesce((SELECT sum(term) FROM terms t WHERE t.rid = s.rid), 0)))) AS model_predictions
FROM scored_rows s JOIN model_registry r ON r.model_version = s.model_version
"""

MATURED_COHORTS = f"""
WITH s AS ({BATCH_SCORING}), l AS ({LABEL_STORE})
SELECT s.loan_id, s.snapshot_date AS cohort_month, l.snapshot_date, s.model_version, s.model_predictions, l.label
FROM s JOIN l ON l.loan_id = s.loan_id AND l.snapshot_date = CAST(s.snapshot_date + INTERVAL 6 MONTH AS DATE)
"""

# AUC by counting label pairs, KS from the empirical class distributions.
AUC_KS_BY_COHORT = f"""
WITH m AS ({MATURED_COHORTS}),
pos AS (SELECT cohort_month, model_predictions AS s FROM m WHERE label = 1),
neg AS (SELECT cohort_month, model_predictions AS s FROM m WHERE label = 0),
cnt AS (SELECT cohort_month, count(*) AS n, count(*) FILTER (WHERE label = 1) AS npos,
               count(*) FILTER (WHERE label = 0) AS nneg FROM m GROUP BY cohort_month),
pairs AS (
  SELECT p.cohort_month, sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS won
  FROM pos p JOIN neg n ON p.cohort_month = n.cohort_month GROUP BY p.cohort_month
),
thr AS (SELECT DISTINCT cohort_month, model_predictions AS t FROM m),
ks AS (
  SELECT t.cohort_month,
         max((SELECT count(*) FROM pos p WHERE p.cohort_month = t.cohort_month AND p.s >= t.t) / c.npos
             - (SELECT count(*) FROM neg n WHERE n.cohort_month = t.cohort_month AND n.s >= t.t) / c.nneg) AS ks
  FROM thr t JOIN cnt c USING (cohort_month) WHERE c.npos > 0 AND c.nneg > 0 GROUP BY t.cohort_month
)
SELECT c.cohort_month, c.n, c.npos AS positives,
       CASE WHEN c.npos > 0 AND c.nneg > 0 THEN p.won / (c.npos * c.nneg) END AS auc,
       CASE WHEN c.npos > 0 AND c.nneg > 0 THEN 2 * p.won / (c.npos * c.nneg) - 1 END AS gini,
       CASE WHEN c.npos > 0 AND c.nneg > 0 THEN greatest(k.ks, 0.0) END AS ks
FROM cnt c LEFT JOIN pairs p USING (cohort_month) LEFT JOIN ks k USING (cohort_month)
"""

COHORT_PERFORMANCE = f"""
WITH m AS ({MATURED_COHORTS}), a AS ({AUC_KS_BY_COHORT}),
v AS (
  SELECT snapshot_date, arg_min(model_version, struct_pack(k := -k, v := model_version)) AS scoring_model_version
  FROM (SELECT snapshot_date, model_version, count(*) AS k FROM m GROUP BY ALL) GROUP BY snapshot_date
),
b AS (SELECT snapshot_date, min(cohort_month) AS cohort_month, avg(label) AS bad_rate FROM m GROUP BY snapshot_date)
SELECT b.snapshot_date, b.cohort_month, v.scoring_model_version, a.n, b.bad_rate, a.auc, a.gini, a.ks,
       r.test_auc AS expected_auc, r.test_auc - a.auc AS auc_gap
FROM b JOIN v USING (snapshot_date) JOIN a ON a.cohort_month = b.cohort_month
LEFT JOIN model_registry r ON r.model_version = v.scoring_model_version
"""

# The escalation rule replayed month by month with a recursive query.
PERFORMANCE_STATUS = f"""
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER (ORDER BY snapshot_date) AS i FROM ({COHORT_PERFORMANCE})
),
graded AS (
  SELECT i, snapshot_date, auc, auc_gap,
         CASE WHEN auc_gap IS NULL OR auc_gap <= 0.05 THEN 'ok' WHEN auc_gap > 0.08 THEN 'act' ELSE 'watch' END AS status
  FROM p WHERE i = 1
  UNION ALL
  SELECT p.i, p.snapshot_date, p.auc, p.auc_gap,
         CASE WHEN p.auc_gap IS NULL OR p.auc_gap <= 0.05 THEN 'ok'
              WHEN p.auc_gap > 0.08 THEN 'act'
              WHEN g.status = 'watch' AND g.snapshot_date = CAST(p.snapshot_date - INTERVAL 1 MONTH AS DATE) THEN 'act'
              ELSE 'watch' END
  FROM graded g JOIN p ON p.i = g.i + 1
)
SELECT g.snapshot_date, g.auc, g.auc_gap, prev.auc AS previous_auc,
       (prev.auc - g.auc) / prev.auc AS mom_drop_pct, g.status,
       coalesce((prev.auc - g.auc) / prev.auc > 0.05, false) OR g.status = 'act' AS alert
FROM graded g
LEFT JOIN p prev ON prev.snapshot_date = CAST(g.snapshot_date - INTERVAL 1 MONTH AS DATE)
"""

SCORE_CHECKS = f"""
WITH f AS ({FEATURE_STORE}), s AS ({BATCH_SCORING}), champ AS ({CHAMPION_BY_MONTH}),
fm AS (SELECT f.snapshot_date, count(*) AS feature_rows FROM f JOIN champ c USING (snapshot_date)
       WHERE c.model_version IS NOT NULL GROUP BY ALL),
sm AS (SELECT snapshot_date, sum(n) AS scored_rows, sum(nulls) AS null_scores,
              count(*) FILTER (WHERE n > 1) AS duplicate_loan_ids
       FROM (SELECT snapshot_date, loan_id, count(*) AS n,
                    count(*) FILTER (WHERE model_predictions IS NULL) AS nulls FROM s GROUP BY ALL)
       GROUP BY snapshot_date)
SELECT fm.snapshot_date, fm.feature_rows, coalesce(sm.scored_rows, 0) AS scored_rows,
       coalesce(sm.null_scores, 0) AS null_scores, coalesce(sm.duplicate_loan_ids, 0) AS duplicate_loan_ids,
       coalesce(sm.scored_rows, 0) = fm.feature_rows AND coalesce(sm.null_scores, 0) = 0
         AND coalesce(sm.duplicate_loan_ids, 0) = 0 AS passed
FROM fm LEFT JOIN sm USING (snapshot_date)
"""

ROC_CURVE = f"""
WITH m AS ({MATURED_COHORTS}),
cnt AS (SELECT cohort_month, count(*) FILTER (WHERE label = 1) AS npos,
               count(*) FILTER (WHERE label = 0) AS nneg FROM m GROUP BY cohort_month),
thr AS (SELECT DISTINCT cohort_month, model_predictions AS threshold FROM m)
SELECT t.cohort_month, t.threshold,
       CASE WHEN c.npos > 0 THEN (SELECT count(*) FROM m WHERE m.cohort_month = t.cohort_month
                                  AND m.label = 1 AND m.model_predictions >= t.threshold) / c.npos END AS tpr,
       CASE WHEN c.nneg > 0 THEN (SELECT count(*) FROM m WHERE m.cohort_month = t.cohort_month
                                  AND m.label = 0 AND m.model_predictions >= t.threshold) / c.nneg END AS fpr
FROM thr t JOIN cnt c USING (cohort_month)
"""
