"""Distribute this package's Python code to executors that do not have it installed."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from riskframe.sources.files import Location
from riskframe.sources.scratch import new_scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Add the package to the Python path of all current and future executors, once per session."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files("riskframe"), "riskframe"):
            archive.writestr(name, source)
    target = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
