"""Queries on how features are distributed by class and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.evaluation import gains_table, with_deciles
from riskframe.models.monitoring import population_stability
from riskframe.operators import statistics
from riskframe.operators.grouping import all_not_null
from riskframe.queries.applications import APPLICATIONS_SQL
from riskframe.queries.claims import CLAIM_TIMING_SQL
from riskframe.queries.features import (
    CLEAN_FEATURES_SQL,
    NUMERIC_VALUES_SQL,
    SPLIT_FEATURES_SQL,
)
from riskframe.queries.parameters import (
    FIRST_NEW_MONTH,
    RUN_DATE,
    SINCE_TRAINING,
    SPLIT,
)
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.claims import add_claim_timing
from riskframe.underwriting.experience import with_agent_claim_total
from riskframe.underwriting.features import build_model_population, model_table
from riskframe.underwriting.model import unpivot_numeric_features

BASELINE_SCORES = (
    "attended_age",
    "impairments_count",
    "productline_risk_score",
    "job_historical_riskscore",
)

# All-time claim count thresholds for low-claim and high-claim agents.
FEW_AGENT_CLAIMS, MANY_AGENT_CLAIMS = 30, 100


def _load_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_numeric_features(
        model_table(Extracts(spark, data_dir), RUN_DATE), "label1"
    )


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of each numeric feature by class."""
    return statistics.describe(
        _load_feature_values(spark, data_dir), by=["feature", "label1"]
    )


FEATURE_SUMMARY_BY_LABEL_SQL = f"""
SELECT feature, label1, count(*) AS row_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT label1, {NUMERIC_VALUES_SQL} FROM ({CLEAN_FEATURES_SQL}))
GROUP BY feature, label1
"""


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of each numeric feature by class, in one pass without a sort."""
    return statistics.approx_quartiles(
        _load_feature_values(spark, data_dir), ["feature", "label1"]
    )


def baseline_decile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build single-feature gains tables on the test set as baselines for the random forest."""
    test = model_table(Extracts(spark, data_dir), RUN_DATE, only=SPLIT.test_period)
    test = materialize(
        test.select(*APPLICATION_KEY, "label1", *BASELINE_SCORES), "baselines"
    )
    scores = test.unpivot([*APPLICATION_KEY, "label1"], None, "score_name", "score")
    ranked = with_deciles(scores, "score", APPLICATION_KEY, by=["score_name"])
    return gains_table(ranked, "score", "label1", by=["score_name"])


BASELINE_DECILE_REPORTS_SQL = f"""
WITH scores AS (
    SELECT proposal_num, life_seq, label1, unnest({list(BASELINE_SCORES)}) AS score_name,
        unnest([{", ".join(BASELINE_SCORES)}]) AS score
    FROM ({SPLIT_FEATURES_SQL}) WHERE split = 'test'
), ranked AS (
    SELECT *, greatest(1, ceil(10 * percent_rank() OVER (
        PARTITION BY score_name ORDER BY score, proposal_num, life_seq) - 1e-12)) AS own
    FROM scores
)
SELECT score_name, d::INT AS decile,
    count(*) FILTER (own = d AND label1 = 0) AS negatives,
    count(*) FILTER (own = d AND label1 = 1) AS positives,
    count(*) FILTER (own = d) AS total,
    avg(label1) FILTER (own >= d) AS cs_risk_rate,
    (10 * d) || '%' AS target_xpress_rate,
    avg(label1) FILTER (own <= d) AS risk_if_xpress,
    avg((own >= d)::INT) FILTER (label1 = 1) AS pct_risk_covered,
    avg(label1) FILTER (own = d) AS decile_riskrate,
    min(score) FILTER (own = d) AS score_min,
    max(score) FILTER (own = d) AS score_max
FROM (SELECT *, unnest(range(1, 11)) AS d FROM ranked) GROUP BY score_name, d
"""


def _load_agent_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Extracts(spark, data_dir)
    test = build_model_population(data, only=SPLIT.test_period)
    totals = with_agent_claim_total(test, add_claim_timing(data.claims, data.policies))
    return totals.select("label1", F.col("agent_claims").alias("value"))


_AGENT_CLAIM_TOTALS_SQL = f"""
SELECT label1,
    (SELECT count(la_num) FROM ({CLAIM_TIMING_SQL}) WHERE agentnumber = agent_code) AS measure
FROM ({SPLIT_FEATURES_SQL}) JOIN ({APPLICATIONS_SQL}) USING (proposal_num, life_seq)
WHERE split = 'test'
"""


def agent_risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test applications in ten equal-width bins of all-time agent claims, if below 100."""
    totals = _load_agent_claim_totals(spark, data_dir)
    return statistics.histogram(totals.where(F.col("value") < MANY_AGENT_CLAIMS))


AGENT_RISK_HISTOGRAM_SQL = f"""
WITH kept AS (
    SELECT measure, min(measure) OVER () AS least_seen, max(measure) OVER () AS most_seen
    FROM ({_AGENT_CLAIM_TOTALS_SQL}) WHERE measure < 100
), candidates AS (
    SELECT measure, unnest(range(1, 11))::INT AS bin,
        least_seen - if(least_seen = most_seen, 0.5, 0)::DOUBLE AS lo,
        most_seen + if(least_seen = most_seen, 0.5, 0)::DOUBLE AS hi
    FROM kept
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_low, lo + bin * (hi - lo) / 10 AS bin_high,
    count(*) FILTER (10 * (measure - lo) >= (bin - 1) * (hi - lo)
        AND (10 * (measure - lo) < bin * (hi - lo) OR bin = 10)) AS row_count
FROM candidates GROUP BY bin, lo, hi
"""


def agent_risk_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of claim counts by class, for low- and high-claim agents."""
    claims = F.col("value")
    band = F.when(claims <= FEW_AGENT_CLAIMS, "low").when(
        claims > MANY_AGENT_CLAIMS, "high"
    )
    banded = (
        _load_agent_claim_totals(spark, data_dir)
        .withColumn("band", band)
        .where(all_not_null("band"))
    )
    return statistics.box_statistics(banded, by=["band", "label1"])


AGENT_RISK_BOX_STATISTICS_SQL = f"""
WITH boxes AS (
    SELECT *, quantile_cont(measure::DOUBLE, [0.25, 0.5, 0.75])
        OVER (PARTITION BY measure <= 30, label1) AS q
    FROM ({_AGENT_CLAIM_TOTALS_SQL}) WHERE measure <= 30 OR measure > 100
), fenced AS (
    SELECT *, measure BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM boxes
)
SELECT if(measure <= 30, 'low', 'high') AS band, label1, count(*) AS row_count,
    q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(measure) FILTER (inside) AS whisker_low, max(measure) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY band, label1, q
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's drift (PSI) between the training set and new applications."""
    is_training = SPLIT.in_training
    is_new = F.col("ym") >= FIRST_NEW_MONTH
    table = model_table(Extracts(spark, data_dir), RUN_DATE, only=SINCE_TRAINING)
    table = table.where(is_training | is_new)
    values = unpivot_numeric_features(
        table.withColumn("trained_on", is_training), "trained_on"
    )
    return population_stability(values, is_baseline=F.col("trained_on"))


FEATURE_DRIFT_SQL = f"""
WITH observed AS (
    SELECT ym < 201906 AS trained_on, {NUMERIC_VALUES_SQL}
    FROM ({SPLIT_FEATURES_SQL}) WHERE split = 'train' OR ym >= 201906
), banded AS (
    SELECT *, least(9, 10 * count(*) FILTER (trained_on) OVER smaller
        // count(*) FILTER (trained_on) OVER (PARTITION BY feature)) AS band
    FROM observed
    WINDOW smaller AS (
        PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), shares AS (
    SELECT feature, count(*) FILTER (trained_on) AS b, count(*) FILTER (NOT trained_on) AS c,
        (b + 0.5) / sum(b + 0.5) OVER (PARTITION BY feature) AS p,
        (c + 0.5) / sum(c + 0.5) OVER (PARTITION BY feature) AS q
    FROM banded GROUP BY feature, band
)
SELECT feature, sum(b)::BIGINT AS baseline_rows, sum(c)::BIGINT AS current_rows,
    if(sum(b) > 0 AND sum(c) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM shares GROUP BY feature
"""
