"""The underwriting feature jobs: agents' monthly claim counts, and the encoded model table."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.models.encoding import DEFAULT_MAX_INDICATORS, Vocabulary
from riskframe.months import Period
from riskframe.operators.grouping import all_not_null
from riskframe.plans.lapse import LapseStore
from riskframe.session import run_concurrently
from riskframe.sources.delimited import read_delimited, write_delimited
from riskframe.sources.extracts import Extracts
from riskframe.sources.monthly import MonthlyTable
from riskframe.sources.schemas import INT, LONG, schema
from riskframe.sources.scratch import materialize
from riskframe.sources.versions import VersionedDirectory
from riskframe.underwriting.agents import count_claims_by_agent_month
from riskframe.underwriting.applications import get_current_applications
from riskframe.underwriting.audits import count_non_nulls
from riskframe.underwriting.claims import label_claims
from riskframe.underwriting.features import (
    LABELED_TABLE_SCHEMA,
    MODEL_TABLE_SCHEMA,
    PrecomputedHistory,
    model_table,
)
from riskframe.underwriting.model import CATEGORICAL_FEATURES

log = logging.getLogger(__name__)

AGENT_MONTHLY_CLAIMS = schema(ym=INT, agent_code=LONG, claims=LONG)


def collect_distinct_months(df: DataFrame) -> list[int]:
    """Return the sorted, distinct non-null ``ym`` values. Low cardinality makes the collect safe."""
    return sorted(
        row.ym for row in df.where(all_not_null("ym")).select("ym").distinct().collect()
    )


def get_agent_claims_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return the table of monthly claim counts per agent under ``folder``."""
    return MonthlyTable(spark, f"{folder}/agent_monthly_claims", AGENT_MONTHLY_CLAIMS)


def store_agent_claims(data: Extracts, folder: str) -> MonthlyTable:
    """Write each agent's claim count for every month that has applications."""
    table = get_agent_claims_table(data.spark, folder)
    claim_counts = count_claims_by_agent_month(label_claims(data.claims, data.policies))
    table.replace(claim_counts, collect_distinct_months(get_current_applications(data)))
    return table


def load_stored_history(
    spark: SparkSession, lapse_folder: str, agent_folder: str
) -> PrecomputedHistory:
    """Load the lapse run's latest coverage snapshot and all monthly agent claim counts."""
    snapshots = LapseStore(spark, lapse_folder).snapshots
    if not snapshots.months():
        raise FileNotFoundError(f"No coverage snapshot is stored in {lapse_folder}")
    agent_claims = get_agent_claims_table(spark, agent_folder)
    if not agent_claims.months():
        log.warning(
            "No agent months are stored in %s, so all agents count 0 claims",
            agent_folder,
        )
    return PrecomputedHistory(snapshots.read_latest(), agent_claims.read())


def build_model_table(
    data: Extracts,
    as_of: date | PrecomputedHistory,
    only: Period | None = None,
    agent_lag_months: int = 0,
) -> DataFrame:
    """Build and materialize the model table so that repeated reads do not recompute it."""
    return materialize(model_table(data, as_of, only, agent_lag_months), "model-table")


def publish_model_table(
    data: Extracts,
    lapse_folder: str,
    agent_folder: str,
    output_folder: str,
    agent_lag_months: int = 0,
) -> DataFrame:
    """Build the model table with all four labels from the monthly jobs' outputs, and publish it.

    It supersedes the previous version under ``output_folder``. The coverage log is not read.
    """
    history = load_stored_history(data.spark, lapse_folder, agent_folder)
    model_df = model_table(data, history, agent_lag_months=agent_lag_months)
    with VersionedDirectory(data.spark, output_folder).publish() as version_path:
        model_df.to(LABELED_TABLE_SCHEMA).write.parquet(version_path)
    log.info("Published the model table %s", version_path)
    return load_latest_model_table(data.spark, output_folder)


def load_latest_model_table(spark: SparkSession, output_folder: str) -> DataFrame:
    """Load the latest table published by :func:`publish_model_table`."""
    return spark.read.schema(LABELED_TABLE_SCHEMA).parquet(
        VersionedDirectory(spark, output_folder).latest()
    )


@dataclass(frozen=True)
class FeatureTable:
    """The one-hot encoded model table as TSV, with the vocabulary that defines its indicator columns."""

    spark: SparkSession
    folder: str
    max_indicators: int = DEFAULT_MAX_INDICATORS

    def write(self, model_df: DataFrame) -> None:
        """Fit a vocabulary on the full model table; write it with the encoded rows and non-null counts."""
        vocabulary = Vocabulary.fit(model_df, CATEGORICAL_FEATURES, self.max_indicators)
        encoded_df = vocabulary.encode(model_df.to(MODEL_TABLE_SCHEMA))
        run_concurrently(
            self.spark,
            [
                lambda: vocabulary.save(self.spark, f"{self.folder}/vocabulary"),
                lambda: write_delimited(encoded_df, f"{self.folder}/table.tsv"),
                lambda: count_non_nulls(encoded_df).write.parquet(
                    f"{self.folder}/column_counts"
                ),
            ],
        )
        log.info("Stored the feature table in %s", self.folder)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The categories that the indicator columns encode."""
        path = f"{self.folder}/vocabulary"
        return Vocabulary.load(
            self.spark, path, CATEGORICAL_FEATURES, self.max_indicators
        )

    def read(self) -> DataFrame:
        """Read the encoded table with an explicit schema."""
        passthrough_fields = [
            field
            for field in MODEL_TABLE_SCHEMA
            if field.name not in CATEGORICAL_FEATURES
        ]
        indicator_schema = schema(**dict.fromkeys(self.vocabulary.indicators, INT))
        encoded_schema = StructType([*passthrough_fields, *indicator_schema])
        return read_delimited(self.spark, f"{self.folder}/table.tsv", encoded_schema)

    def column_counts(self) -> DataFrame:
        """Read the non-null count of each stored column."""
        return self.spark.read.parquet(f"{self.folder}/column_counts")


def run_features(model_df: DataFrame, folder: str) -> FeatureTable:
    """One-hot encode a stored model table and publish the result as the latest version."""
    with VersionedDirectory(model_df.sparkSession, folder).publish() as version_path:
        FeatureTable(model_df.sparkSession, version_path).write(model_df)
    return FeatureTable(model_df.sparkSession, version_path)


def load_latest_features(spark: SparkSession, folder: str) -> FeatureTable:
    """Load the latest feature table published by :func:`run_features`."""
    return FeatureTable(spark, VersionedDirectory(spark, folder).latest())
