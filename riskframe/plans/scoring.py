"""Scoring and routing of new applications with a saved model (inference only)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.evaluation import with_route
from riskframe.models.forest import SCORE_COLUMNS, RiskModel
from riskframe.months import parse_month
from riskframe.plans.features import collect_distinct_months
from riskframe.plans.training import ModelRun
from riskframe.sources.monthly import MonthlyTable
from riskframe.sources.schemas import DOUBLE, INT, LONG, TEXT, schema

log = logging.getLogger(__name__)

_APPLICATION_COLUMNS = {"proposal_num": LONG, "life_seq": INT, "ym": INT}
SCORES = schema(**_APPLICATION_COLUMNS, **SCORE_COLUMNS)
ROUTES = schema(
    **_APPLICATION_COLUMNS,
    risk_pct=DOUBLE,
    cutoff_decile=INT,
    cutoff=DOUBLE,
    route=TEXT,
)


def run_scoring(
    run: ModelRun,
    model_df: DataFrame,
    first_month: int,
    tolerated_rate: float,
    folder: str,
) -> DataFrame:
    """Score and route the model table's new rows with the model and deciles of a published run."""
    scores = store_scores(run.load_model(), model_df, first_month, folder)
    return store_routes(scores, run.report("deciles"), tolerated_rate, folder)


def store_scores(
    model: RiskModel, model_df: DataFrame, first_month: int, folder: str
) -> DataFrame:
    """Score the model table from ``first_month`` onward and overwrite those months' score partitions."""
    new_applications = model_df.where(F.col("ym") >= parse_month(first_month))
    months = collect_distinct_months(new_applications)
    scores_table = MonthlyTable(model_df.sparkSession, f"{folder}/scores", SCORES)
    scores_table.replace(model.score(new_applications), months)
    log.info("Stored the scores of %s", months)
    return scores_table.read(months)


def store_routes(
    scores: DataFrame, decile_report: DataFrame, tolerated_rate: float, folder: str
) -> DataFrame:
    """Route applications using the scoring model's decile report and overwrite their monthly partitions."""
    months = collect_distinct_months(scores)
    routes_table = MonthlyTable(scores.sparkSession, f"{folder}/routes", ROUTES)
    routes_table.replace(with_route(scores, decile_report, tolerated_rate), months)
    log.info("Stored the routes of %s", months)
    return routes_table.read(months)
