"""The insurer's raw tables, read from a directory of Parquet extracts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import nan_to_null
from riskframe.sources.schemas import DOUBLE, EXTRACT_SCHEMAS


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Every raw data reader applies this."""
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


@dataclass(frozen=True)
class Extracts:
    """Tables stored as ``<folder>/<name>.parquet``. Only those that a job uses need to exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one extract with its declared schema."""
        reader = self.spark.read.schema(EXTRACT_SCHEMAS[name])
        return replace_nans_with_null(reader.parquet(f"{self.folder}/{name}.parquet"))

    @cached_property
    def proposals(self) -> DataFrame:
        """One row per saved version of a proposal."""
        return self.table("proposals")

    @cached_property
    def lives(self) -> DataFrame:
        """One row per insured life on a proposal version."""
        return self.table("lives")

    @cached_property
    def exams(self) -> DataFrame:
        """One row per medical exam requested for an insured life."""
        return self.lives.select("la_info_id", F.inline("exams"))

    @cached_property
    def customer_records(self) -> DataFrame:
        """Customer details as entered on each proposal; ``client_code`` identifies the customer."""
        return self.table("customer_records")

    @cached_property
    def components(self) -> DataFrame:
        """One row per basic coverage or rider on a proposal version."""
        return self.table("components")

    @cached_property
    def answers(self) -> DataFrame:
        """Questionnaire answers and their corrections; ``client_id`` is the life number."""
        return self.table("answers")

    @cached_property
    def claims(self) -> DataFrame:
        """Claim events; ``la_num`` is the insured's client code."""
        return self.table("claims")

    @cached_property
    def policies(self) -> DataFrame:
        """One row per issued policy."""
        return self.table("policies")

    @cached_property
    def coverages(self) -> DataFrame:
        """Full change history of each coverage; ``lifcnum`` is the insured's client code."""
        return self.table("coverages")

    @cached_property
    def client_occupations(self) -> DataFrame:
        """The client register, with client codes stored as strings."""
        return self.table("client_occupations")

    @cached_property
    def legacy_decisions(self) -> DataFrame:
        """Decisions from the legacy decision engine, per life and benefit."""
        return self.table("legacy_decisions")

    @cached_property
    def engine_outcomes(self) -> DataFrame:
        """Runs of the new decision engine; ``client_id`` is the life number."""
        return self.table("engine_outcomes")

    @cached_property
    def premium_payments(self) -> DataFrame:
        """One row per premium bill, with the amount paid to date."""
        return self.table("premium_payments")

    @cached_property
    def product_sheets(self) -> DataFrame:
        """The union of four manually maintained lookup sheets."""
        return self.table("product_sheets")
