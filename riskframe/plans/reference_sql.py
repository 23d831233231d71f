"""Reference SQL for DuckDB, stating what several jobs return.

Each constant runs over views named after the tables (``prediction_docs``,
``intake_messages``, ``review_texts``) and returns the same rows and columns
as the job of the same name with its default arguments. Tests compare the
two. Rounding is half up in doubles, ``floor(x * 10^d + 0.5) / 10^d``, as
in the jobs.
"""

COUNT_RECORDS = "SELECT count(*) AS records FROM prediction_docs"

RISK_DISTRIBUTION = """
SELECT prediction_label, count(*) AS records
FROM prediction_docs WHERE prediction_label IS NOT NULL
GROUP BY prediction_label
"""

MEAN_PROBABILITY = """
SELECT coalesce(floor(avg(probability) * 10000 + 0.5) / 10000, CAST(0 AS DOUBLE)) AS mean_probability
FROM prediction_docs
"""

RISK_BY_GROUP = """
SELECT sex, prediction_label, count(*) AS records
FROM prediction_docs
WHERE sex IS NOT NULL AND sex <> '' AND prediction_label IS NOT NULL AND prediction_label <> ''
GROUP BY sex, prediction_label
"""

RECENT_ALERT_MEANS = """
WITH a AS (
  SELECT * FROM prediction_docs WHERE prediction_label = 'riesgo'
  ORDER BY timestamp DESC, record_id DESC LIMIT 20
)
SELECT count(*) AS alerts,
  floor(avg(age) * 100 + 0.5) / 100 AS age,
  floor(avg(resting_bp) * 100 + 0.5) / 100 AS resting_bp,
  floor(avg(cholesterol) * 100 + 0.5) / 100 AS cholesterol,
  floor(avg(max_hr) * 100 + 0.5) / 100 AS max_hr,
  floor(avg(oldpeak) * 100 + 0.5) / 100 AS oldpeak
FROM a
"""

CONFUSION_MATRIX = """
SELECT
  count(*) FILTER (WHERE heart_disease = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE heart_disease = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE heart_disease = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE heart_disease = 1 AND prediction = 0) AS fn,
  count(*) AS total
FROM prediction_docs
"""

CLASSIFICATION_METRICS = """
WITH c AS (
  SELECT
    CAST(count(*) FILTER (WHERE heart_disease = 1 AND prediction = 1) AS DOUBLE) AS tp,
    CAST(count(*) FILTER (WHERE heart_disease = 0 AND prediction = 0) AS DOUBLE) AS tn,
    CAST(count(*) FILTER (WHERE heart_disease = 0 AND prediction = 1) AS DOUBLE) AS fp,
    CAST(count(*) FILTER (WHERE heart_disease = 1 AND prediction = 0) AS DOUBLE) AS fn,
    CAST(count(*) AS DOUBLE) AS total
  FROM prediction_docs
), r AS (
  SELECT *,
    CASE WHEN total = 0 THEN 0 ELSE (tp + tn) / total END AS acc,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r
  FROM c
)
SELECT
  floor(acc * 10000 + 0.5) / 10000 AS accuracy,
  floor(p * 10000 + 0.5) / 10000 AS precision,
  floor(r * 10000 + 0.5) / 10000 AS recall,
  floor((CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END) * 10000 + 0.5) / 10000 AS f1
FROM r
"""

AUC_ROC = """
WITH d AS (
  SELECT heart_disease AS y, probability AS s FROM prediction_docs
  WHERE heart_disease IN (0, 1) AND probability IS NOT NULL
), ranked AS (
  SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM d
), t AS (
  SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg,
         sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rank_sum
  FROM ranked
)
SELECT
  CASE WHEN pos > 0 AND neg > 0 THEN
    floor(((CAST(rank_sum AS DOUBLE) - CAST(pos AS DOUBLE) * (pos + 1) / 2.0)
           / (CAST(pos AS DOUBLE) * CAST(neg AS DOUBLE))) * 10000 + 0.5) / 10000
  END AS auc,
  pos AS positives, neg AS negatives
FROM t
"""

RISK_SHARE = """
SELECT prediction_label, count(*) AS records,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM prediction_docs WHERE prediction_label IS NOT NULL
GROUP BY prediction_label
"""

COHORT_RISK_PROFILE = """
SELECT sex, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, chest_pain_type,
  count(*) AS records,
  count(*) FILTER (WHERE prediction_label = 'riesgo') AS at_risk,
  CAST(count(*) FILTER (WHERE prediction_label = 'riesgo') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS risk_rate,
  avg(probability) AS mean_probability
FROM prediction_docs
WHERE sex IS NOT NULL AND age IS NOT NULL AND chest_pain_type IS NOT NULL
GROUP BY 1, 2, 3
"""

REPLAYED_RECORD_COUNTS = """
WITH g AS (
  SELECT count(*) AS copies FROM prediction_docs
  GROUP BY age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr,
           exercise_angina, oldpeak, st_slope, heart_disease, probability, prediction_label
)
SELECT copies, count(*) AS groups, copies * count(*) AS "rows" FROM g GROUP BY copies
"""

METRICS_BY_SEX = """
WITH c AS (
  SELECT sex,
    count(*) FILTER (WHERE heart_disease = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE heart_disease = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE heart_disease = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE heart_disease = 1 AND prediction = 0) AS fn,
    count(*) AS total
  FROM prediction_docs WHERE sex IS NOT NULL AND sex <> ''
  GROUP BY sex
), r AS (
  SELECT *,
    CASE WHEN total = 0 THEN 0 ELSE CAST(tp + tn AS DOUBLE) / total END AS acc,
    CASE WHEN tp + fp = 0 THEN 0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p,
    CASE WHEN tp + fn = 0 THEN 0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS r
  FROM c
)
SELECT sex, tp, tn, fp, fn, total,
  floor(acc * 10000 + 0.5) / 10000 AS accuracy,
  floor(p * 10000 + 0.5) / 10000 AS precision,
  floor(r * 10000 + 0.5) / 10000 AS recall,
  floor((CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END) * 10000 + 0.5) / 10000 AS f1
FROM r
"""

FILTER_BY_RISK = "SELECT record_id, prediction_label FROM prediction_docs WHERE prediction_label = 'riesgo'"

FILTER_BY_SEX = "SELECT record_id, sex FROM prediction_docs WHERE sex = 'M'"

FILTER_COHORT = """
SELECT record_id, sex, age, chest_pain_type, prediction_label, probability FROM prediction_docs
WHERE sex IN ('M') AND age BETWEEN 40 AND 60 AND chest_pain_type IN ('ASY', 'NAP')
"""

RISK_LABEL = """
SELECT record_id, prediction, CASE WHEN prediction = 1 THEN 'riesgo' ELSE 'sin_riesgo' END AS label
FROM prediction_docs
"""

ASSIGN_RECORD_ID = """
SELECT DISTINCT topic || ':' || CAST(partition AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS record_id,
  topic, partition, "offset"
FROM intake_messages
"""

SENDER_RETRY_DUPLICATES = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", key, value FROM intake_messages),
l AS (SELECT *, lag(value) OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM m)
SELECT decode(key) AS device, count(*) AS messages,
  count(*) FILTER (WHERE value IS NOT NULL AND octet_length(value) > 0 AND value = prev) AS resends
FROM l GROUP BY 1
"""

INDEX_LABELS = """
SELECT sentimiento AS label, count(*) AS reviews,
  CAST(row_number() OVER (ORDER BY count(*) DESC, sentimiento ASC) - 1 AS DOUBLE) AS "index"
FROM review_texts WHERE sentimiento IS NOT NULL
GROUP BY sentimiento
"""

DUPLICATE_UPLOAD_FILES = """
WITH f AS (
  SELECT file_name, count(*) AS lines,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM intake_csv_lines GROUP BY file_name
), g AS (
  SELECT content, lines, min(file_name) AS first_file, count(*) AS files_in_group
  FROM f GROUP BY content, lines HAVING count(*) >= 2
)
SELECT f.file_name, g.first_file, g.files_in_group, f.lines
FROM f JOIN g ON f.content = g.content AND f.lines = g.lines
"""

TOKENIZE = """
WITH t AS (
  SELECT review_id,
    regexp_replace(lower(coalesce(texto_limpio, '')), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS s
  FROM review_texts
)
SELECT review_id,
  CASE WHEN s = '' THEN CAST([] AS VARCHAR[]) ELSE string_split_regex(s, '[ \\t\\n\\r\\f\\v]+') END AS tokens
FROM t
"""

ALERT_THRESHOLD_TABLE = """
WITH s AS (
  SELECT probability AS threshold, count(*) FILTER (heart_disease = 1) AS pos, count(*) FILTER (heart_disease = 0) AS neg
  FROM prediction_docs
  WHERE heart_disease IN (0, 1) AND probability IS NOT NULL AND prediction IS NOT NULL
  GROUP BY probability
), c AS (
  SELECT threshold, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS p, sum(neg) OVER () AS n
  FROM s WINDOW w AS (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(n - fp AS BIGINT) AS tn,
  CAST(p - tp AS BIGINT) AS fn, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
  CASE WHEN p = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / p END AS recall
FROM c
"""
