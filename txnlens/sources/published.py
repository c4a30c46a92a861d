"""Versioned Parquet tables with atomic, immutable commits.

Each version is written to a new directory and committed by creating an empty marker file of the
same name under ``_published``. An interrupted run leaves a directory without a marker, which
readers ignore, so any job can safely be rerun. Markers are grouped into one directory per thousand
versions, so lookup cost stays constant for long-running streams. This module never deletes data;
expiring old versions is left to the storage retention policy. Each table supports only one writer
at a time.
"""

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_GROUP_SIZES = (10**6, 10**3)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PublishedTable:
    """A versioned table stored under one path, on any file system that Spark can write to."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        """Partitioned tables require ``schema``: an empty version has no files to infer it from."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._apache = spark.sparkContext._jvm.org.apache
        self._hadoop = self._apache.hadoop.fs
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop.Path(self.path).getFileSystem(hadoop_conf)

    def versions(self, after: int = -1) -> dict[int, str]:
        """Map each published version above ``after`` to its directory, in ascending order."""
        return dict(
            sorted(takewhile(lambda entry: entry[0] > after, self._newest_first()))
        )

    def latest_version(self, before: float = math.inf) -> int:
        """Return the highest published version below ``before``, or -1 if there is none."""
        return next(self._newest_first(before), (-1,))[0]

    def folder(self, version: int | None = None) -> str:
        """Return the data directory of ``version`` (default: latest)."""
        before = math.inf if version is None else version + 1
        found_version, version_dir = next(self._newest_first(before), (None, None))
        if version_dir is None or version not in (None, found_version):
            raise FileNotFoundError(
                f"no such version has been published under {self.path}"
            )
        return version_dir

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        note: Any = None,
    ) -> DataFrame:
        """Write ``df`` as the next version and read it back.

        The write is skipped if the given ``version`` already exists, which makes replaying a
        micro-batch idempotent. ``note`` is small JSON metadata committed atomically with the data.
        It may also be a callable that takes the output directory and returns the metadata.
        """
        if version is None:
            version = self.latest_version() + 1
        if self.latest_version(before=version + 1) != version:
            dir_name = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
            df.write.partitionBy(*partition_by).parquet(f"{self.path}/{dir_name}")
            if callable(note):
                note = note(f"{self.path}/{dir_name}")
            if note is not None:
                self._create(f"{dir_name}/_note.json", json.dumps(note))
            group_path = "/".join(
                f"v{version - version % size:010d}" for size in _GROUP_SIZES
            )
            self._create(f"_published/{group_path}/{dir_name}", "")
        self._schema = self._schema or df.schema
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version`` (default: latest)."""
        return self._reader().parquet(self.folder(version))

    def note(self, version: int | None = None) -> Any:
        """Return the JSON metadata published with ``version`` (default: latest)."""
        stream = self._files.open(
            self._hadoop.Path(f"{self.folder(version)}/_note.json")
        )
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def partitions(self, version_dir: str, column: str) -> list[int | None]:
        """List the values of the integer partition ``column`` under ``version_dir``."""
        statuses = self._files.listStatus(self._hadoop.Path(version_dir))
        name_parts = (status.getPath().getName().partition("=") for status in statuses)
        values = (value for name, _, value in name_parts if name == column)
        return [None if value == _NULL_PARTITION else int(value) for value in values]

    def read_appended(self, after: int = -1) -> DataFrame:
        """Read the union of all versions above ``after``, for append-only tables."""
        if version_dirs := self.versions(after).values():
            return self._reader().parquet(*version_dirs)
        raise FileNotFoundError(f"no such version has been published under {self.path}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._schema) if self._schema else self.spark.read

    def _create(self, relative_path: str, content: str) -> None:
        stream = self._files.create(
            self._hadoop.Path(f"{self.path}/{relative_path}"), False
        )
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def _newest_first(
        self, before: float = math.inf, group_path: str = "_published"
    ) -> Iterator[tuple[int, str]]:
        """Yield (version, directory) below ``before``, newest first. Groups are listed lazily."""
        marker_dir = self._hadoop.Path(f"{self.path}/{group_path}")
        if not self._files.exists(marker_dir):
            return
        paths = self._hadoop.FileUtil.stat2Paths(self._files.listStatus(marker_dir))
        # Fetch the listing as a single string to avoid several Py4J calls per version.
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        entries = re.findall(rf"/{group_path}/(v(\d+)(-[0-9a-f]+)?)(?=,|}}$)", listing)
        for name, version, attempt_id in sorted(entries, reverse=True):
            if int(version) >= before:
                continue
            if attempt_id:
                yield int(version), f"{self.path}/{name}"
            else:
                yield from self._newest_first(before, f"{group_path}/{name}")
