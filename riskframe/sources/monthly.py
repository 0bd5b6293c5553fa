"""Tables partitioned by month, with partition-level reads and overwrites."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources.delimited import delimited_reader, delimited_writer
from riskframe.sources.files import Location
from riskframe.sources.literals import literal_table


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table at ``path``, partitioned by the yyyyMM ``month_column`` in ``schema``."""

    spark: SparkSession
    path: str
    schema: StructType
    month_column: str = "ym"

    @property
    def name(self) -> str:
        """The table name, taken from the last path segment."""
        return self.path.rpartition("/")[2]

    def replace(
        self, df: DataFrame, months: Iterable[int], by_month: bool = False
    ) -> None:
        """Overwrite only the partitions for ``months`` with the matching rows of ``df``.

        The write is idempotent and safe to retry after a partial failure. Set ``by_month`` to skip
        the shuffle if ``df`` is already partitioned by month, e.g. read from another monthly table.
        """
        months = sorted(set(months))
        df = df.where(F.col(self.month_column).isin(months)).to(self.schema)
        if len(months) > 1 and not by_month:
            # Rebalance to compact small months into few files and split large ones across tasks.
            df = df.hint("rebalance", self.month_column)

        old_files = {
            ym: self._folder(ym).any_data_file() for ym in self._stored(months)
        }
        writer = self._writer(
            df.withColumn(self._folder_column, F.col(self.month_column))
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self._folder_column).save(self.path)

        # Dynamic partition overwrite skips months with no new rows, so clear their stale files.
        for ym, old_file in old_files.items():
            if old_file and old_file.exists():
                empty_df = self._empty().drop(self._folder_column)
                self._writer(empty_df).mode("overwrite").save(self._folder(ym).path)

    def months(self) -> list[int]:
        """Return the stored months in ascending order, using only partition directory names."""
        return Location(self.spark, self.path).partition_values(self._folder_column)

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read ``months`` (all by default) without listing files in other partitions.

        Missing partitions are treated as empty.
        """
        selected_months = self.months() if months is None else self._stored(months)
        if not selected_months:
            return self._empty()
        partition_paths = [self._folder(ym).path for ym in selected_months]
        return (
            self._reader()
            .schema(self.schema)
            .load(partition_paths)
            .select(*self.schema.names)
        )

    def read_latest(self) -> DataFrame:
        """Read the latest monthly partition."""
        return self.read(self.months()[-1:])

    def _stored(self, months: Iterable[int]) -> list[int]:
        return sorted(set(months).intersection(self.months()))

    def _folder(self, ym: int) -> Location:
        return Location(self.spark, self.path) / f"{self._folder_column}={ym}"

    def _empty(self) -> DataFrame:
        return literal_table(self.spark, [], self.schema)

    @property
    def _folder_column(self) -> str:
        return self.month_column

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Zstandard output is about a third smaller than the default codec's for IDs and dates.
        return df.write.format("parquet").option("compression", "zstd")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").option("basePath", self.path)


class MonthlyText(MonthlyTable):
    """A monthly table stored as TSV. Every file includes a header and all columns."""

    _folder_column = "month"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return delimited_writer(df)

    def _reader(self) -> DataFrameReader:
        return delimited_reader(self.spark)
