"""Atomic publishing of outputs that require multiple writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

from riskframe.sources.files import Location

VERSION_COLUMN = "version"

# Version kind for a self-contained full snapshot.
FULL = "full"


class VersionedDirectory:
    """Numbered subdirectories that become visible to readers once a commit marker is written.

    Publishing never renames or overwrites files, so it is safe on object stores, and a failed
    write leaves the previous version current. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        self._markers = self._root / "_published"
        self._known: dict[int, str] = {}

    @contextmanager
    def publish(self, kind: str = FULL) -> Iterator[str]:
        """Yield the path of a new version, and publish it as ``kind`` if the block succeeds."""
        candidate_versions = count(max(self.published(), default=0) + 1)
        version = next(v for v in candidate_versions if not self._begun(v))
        yield self.path(version)
        (self._markers / f"{version}.{kind}").write_text("")
        self._known = {**self._known, version: kind}

    def published(self) -> dict[int, str]:
        """Return a mapping from each published version to its kind, oldest first.

        The marker listing is cached and only refreshed when a newer version directory exists, so
        a stream does not list all previous batches on every micro-batch.
        """
        if not self._known or self._begun(max(self._known) + 1):
            markers = (
                name.split(".") for name in self._markers.names() if name[0].isdigit()
            )
            self._known = dict(
                sorted((int(version), kind) for version, kind in markers)
            )
        return self._known

    def latest(self) -> str:
        """Return the path of the latest published version."""
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published at {self._root.path}")
        return self.path(max(versions))

    def path(self, version: int) -> str:
        """Return the directory path for ``version``."""
        return (self._root / f"{VERSION_COLUMN}={version}").path

    def _begun(self, version: int) -> bool:
        return Location(self._root.spark, self.path(version)).exists()
