"""Streaming file sources and exactly-once table sinks.

Each sink stores its data in ``<folder>/table`` and its checkpoint in ``<folder>/checkpoint``. The
two must stay in sync: to reprocess from scratch, use a new folder.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.sources.extracts import replace_nans_with_null
from riskframe.sources.files import Location
from riskframe.sources.literals import literal_table
from riskframe.sources.upserts import MergeRule, UpsertTable


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return replace_nans_with_null(reader.parquet(path))


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the stream that maintains it. Restarts resume from the checkpoint."""

    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    compact: Callable[[], None] | None = None

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, then compact and return the table."""
        self._start(availableNow=True).awaitTermination()
        if self.compact:
            self.compact()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        return self.writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )


def append_stream(
    stream: DataFrame, folder: str, partition_by: str, writers: int = 4
) -> LiveTable:
    """Append a stream to a table. The file sink's metadata log hides files from failed batches.

    A batch adds at most ``writers`` files per partition, regardless of the input partitioning.
    """
    spark = stream.sparkSession
    path = f"{folder}/table"

    def read() -> DataFrame:
        if not Location(spark, path).exists():
            return literal_table(spark, [], stream.schema)
        return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)

    repartitioned = stream.repartition(
        partition_by, F.pmod(F.hash(*stream.columns), writers)
    )
    writer = (
        repartitioned.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
    )
    return LiveTable(folder, writer, read)


def merged(
    stream: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
    merge_rule: MergeRule,
) -> LiveTable:
    """Apply ``transform`` to each micro-batch and upsert it exactly once using ``merge_rule``.

    The table is the only state. Without a watermark, a streaming aggregation would keep a second
    copy in the state store indefinitely and reload it after executor loss. Spark also disables
    adaptive query execution for stateful queries, whereas here it can still split skewed keys.
    """
    spark = stream.sparkSession
    schema = transform(literal_table(spark, [], stream.schema)).schema.toNullable()
    table = UpsertTable(spark, f"{folder}/table", schema, merge_rule)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: table.upsert(transform(df), batch_id)
    )
    return LiveTable(folder, writer, table.read, table.compact)
