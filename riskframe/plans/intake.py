"""Ingestion of tab-separated extracts into validated, typed tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.dates import timestamp_or_null
from riskframe.operators.grouping import union_by_name
from riskframe.session import run_concurrently
from riskframe.sources.delimited import TEXT_SCHEMAS, read_text_extract
from riskframe.sources.extracts import Extracts
from riskframe.sources.files import Location
from riskframe.sources.schemas import (
    EXAMS_SCHEMA,
    EXTRACT_SCHEMAS,
    LIVES_SCHEMA,
    TEXT,
    TIMESTAMP,
    schema,
)
from riskframe.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextExtract:
    """Ingestion settings for one extract.

    Rows with a null in a ``required`` column are rejected. ``keyed_dates`` are entered manually, so
    malformed values become null instead of failing the load. See ``read_text_extract`` for the
    other options.
    """

    name: str
    required: tuple[str, ...] = ()
    keyed_dates: tuple[str, ...] = ()
    by_position: bool = False
    quoted: bool = True

    @property
    def text_schema(self) -> StructType:
        """The schema of the columns that can be represented in a flat file."""
        return TEXT_SCHEMAS[self.name]

    @property
    def stored_schema(self) -> StructType:
        """The output schema: typed columns, rejection ``reason`` and validation ``outcome``."""
        column_types = {field.name: field.dataType for field in self.text_schema}
        column_types |= dict.fromkeys(self.keyed_dates, TIMESTAMP)
        return schema(**column_types, reason=TEXT, outcome=TEXT)


UNDERWRITING_EXTRACTS = (
    TextExtract("proposals", required=("proposal_num", "updated_date")),
    TextExtract("lives", required=("life_seq",)),
    TextExtract("customer_records", keyed_dates=("dob",)),
    TextExtract("components"),
    TextExtract("answers", required=("proposal_number", "client_id")),
    TextExtract("claims", required=("polno", "eventdate"), by_position=True),
    TextExtract("policies"),
    TextExtract("engine_outcomes", required=("proposal_number", "client_id")),
)
ALL_EXTRACTS = (
    *UNDERWRITING_EXTRACTS,
    TextExtract("exams", required=("la_info_id",)),
    TextExtract("coverages"),
    TextExtract("client_occupations"),
    TextExtract("legacy_decisions"),
    TextExtract("premium_payments"),
    TextExtract("product_sheets"),
)


@dataclass(frozen=True)
class Intake:
    """Typed tables under ``folder``, partitioned into ``outcome=loaded`` and ``outcome=rejected``."""

    spark: SparkSession
    folder: str
    extracts: Sequence[TextExtract] = UNDERWRITING_EXTRACTS

    @classmethod
    def of(cls, spark: SparkSession, folder: str, *names: str) -> "Intake":
        """Create an intake for the named extracts, all of which must be present at load time."""
        return cls(
            spark,
            folder,
            tuple(extract for extract in ALL_EXTRACTS if extract.name in names),
        )

    @classmethod
    def for_delivery(
        cls,
        spark: SparkSession,
        folder: str,
        text_folder: str,
        unquoted: Sequence[str] = (),
    ) -> "Intake":
        """Create an intake for the known extracts found in ``text_folder``.

        Extracts listed in ``unquoted`` treat quotes as literal characters, even at the start of a field.
        """
        file_names = Location(spark, text_folder).names()
        extracts = tuple(
            replace(extract, quoted=extract.name not in unquoted)
            for extract in ALL_EXTRACTS
            if f"{extract.name}.tsv" in file_names
        )
        if not extracts:
            raise FileNotFoundError(f"{text_folder} holds no known extract")
        return cls(spark, folder, extracts)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Intake":
        """Create an intake for the tables in the latest published version."""
        table_names = Location(
            spark, VersionedDirectory(spark, folder).latest()
        ).names()
        return cls.of(spark, folder, *table_names)

    def load(self, text_folder: str) -> None:
        """Load every ``<text_folder>/<name>.tsv``, which may be a file or a folder of files.

        The tables are published atomically, so if any extract fails, the previous version stays current.
        """
        with VersionedDirectory(self.spark, self.folder).publish() as version_path:
            tasks = [
                partial(self._load, extract, text_folder, version_path)
                for extract in self.extracts
            ]
            run_concurrently(self.spark, tasks)

    def stored(self, name: str) -> DataFrame:
        """Return all rows of an extract, with their ``outcome`` and any rejection ``reason``."""
        stored_schema = {
            extract.name: extract.stored_schema for extract in self.extracts
        }[name]
        version_path = VersionedDirectory(self.spark, self.folder).latest()
        return self.spark.read.schema(stored_schema).parquet(f"{version_path}/{name}")

    def loaded(self, name: str) -> DataFrame:
        """Return the rows of an extract that passed validation."""
        return (
            self.stored(name)
            .where(F.col("outcome") == "loaded")
            .drop("reason", "outcome")
        )

    def rejected(self, name: str) -> DataFrame:
        """Return the rejected rows of an extract, each with its ``reason``."""
        return self.stored(name).where(F.col("outcome") == "rejected").drop("outcome")

    def report(self) -> DataFrame:
        """Count each table's loaded and rejected rows, and the nulls per column in its loaded rows."""
        return union_by_name(map(self._report, self.extracts))

    def _load(self, extract: TextExtract, text_folder: str, version_path: str) -> None:
        raw_df = read_text_extract(
            self.spark,
            f"{text_folder}/{extract.name}.tsv",
            extract.text_schema,
            by_position=extract.by_position,
            quoted=extract.quoted,
        )
        rejection_reasons = (
            F.when(F.col(name).isNull(), f"missing {name}") for name in extract.required
        )
        (
            raw_df.withColumns(
                {name: timestamp_or_null(name) for name in extract.keyed_dates}
            )
            .withColumn(
                "reason", F.nullif(F.concat_ws(", ", *rejection_reasons), F.lit(""))
            )
            .withColumn(
                "outcome", F.when(F.isnull("reason"), "loaded").otherwise("rejected")
            )
            .write.partitionBy("outcome")
            .parquet(f"{version_path}/{extract.name}")
        )
        log.info("Loaded %s", extract.name)

    def _report(self, extract: TextExtract) -> DataFrame:
        columns = extract.text_schema.names
        is_loaded = F.col("outcome") == "loaded"
        null_counts = F.array(
            *(F.count_if(is_loaded & F.col(name).isNull()) for name in columns)
        )
        return (
            self.stored(extract.name)
            .agg(
                F.lit(extract.name).alias("table_name"),
                F.count_if(is_loaded).alias("rows_loaded"),
                F.count_if(~is_loaded).alias("rows_rejected"),
                F.map_from_arrays(F.lit(columns), null_counts).alias("nulls"),
            )
            .select("*", F.explode("nulls").alias("column_name", "null_count"))
            .select(
                "table_name",
                "column_name",
                "rows_loaded",
                "rows_rejected",
                "null_count",
            )
        )


@dataclass(frozen=True)
class LoadedExtracts(Extracts):
    """Input for downstream jobs, read from ``intake`` with a fallback to ``folder`` for other tables.

    Rejected rows are included because the jobs apply their own filters, and a draft still identifies
    a proposal's owner. If lives were loaded without exams, any job that needs the exams fails.
    """

    intake: Intake

    def table(self, name: str) -> DataFrame:
        """Read one extract with its declared schema."""
        df = self.intake.stored(name) if self._has(name) else super().table(name)
        if name == "lives" and self._has("exams"):
            exams_agg = F.collect_list(F.struct("status", "me_it_date")).alias("exams")
            exams_by_life = self.exams.groupBy("la_info_id").agg(exams_agg)
            df = df.drop("exams").join(exams_by_life, "la_info_id", "left")
        elif name == "lives" and self._has("lives"):
            missing_exams_error = F.raise_error(
                "The lives were loaded from text without exams.tsv"
            )
            df = df.withColumn(
                "exams", missing_exams_error.cast(LIVES_SCHEMA["exams"].dataType)
            )
        return df.to(EXTRACT_SCHEMAS[name])

    @cached_property
    def exams(self) -> DataFrame:
        """One row per medical exam requested for an insured life."""
        return (
            self.intake.stored("exams").to(EXAMS_SCHEMA)
            if self._has("exams")
            else super().exams
        )

    def _has(self, name: str) -> bool:
        return any(extract.name == name for extract in self.intake.extracts)
