"""File utilities for any file system that Spark supports: local, HDFS or object store."""

from collections.abc import Callable, Iterable
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.functions.dates import utc_now

_HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A dictionary larger than the CPU cache is slow to write and read, and zstd compresses the same
    # repeated values without it.
    "parquet.dictionary.page.size": str(32 * 2**10),
    # A row group is read by one task, and at the default size would hold millions of compressed rows.
    "parquet.block.size": str(4 * 2**20),
}


def generate_unique_name() -> str:
    """Generate a name that is unique across writers and sorts by creation time."""
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def write_new_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    dense: bool = False,
    /,
    **metrics: Column,
) -> dict[str, Any]:
    """Write Parquet to a path that doesn't exist yet and return the named aggregate metrics.

    Metrics are observed during the write, so they need no second pass and retried tasks aren't
    counted twice. ``dense`` enables higher compression than Spark's default.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    if dense:
        writer = writer.options(**_HIGH_COMPRESSION_OPTIONS)
    writer.parquet(path, partitionBy=list(partition_by))
    return observation.get if metrics else {}


class Folder:
    """A directory accessed through the Hadoop FileSystem for its URI. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and host, so it resolves the same on every node."""
        return self._files.makeQualified(self._root).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def find_last(self, pattern: str) -> str | None:
        """Return the last matching file name without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def sizes(
        self, name_filter: Callable[[list[str]], Iterable[str]] = list
    ) -> dict[str, int]:
        """Return the size in bytes of each top-level file, keyed by name.

        Names are fetched from the JVM in bulk, but each size needs separate Py4J calls. For a large
        directory, pass ``name_filter`` to fetch only the sizes you need.
        """
        entries = self._files.listStatus(self._root)
        index_by_name = {name: index for index, name in enumerate(self._names(entries))}
        selected = (
            (name, entries[index_by_name[name]])
            for name in name_filter(list(index_by_name))
        )
        return {name: entry.getLen() for name, entry in selected if entry.isFile()}

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        target = self._path(name)
        temp_path = self._path(f"{name}.{generate_unique_name()}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def _names(self, entries) -> list[str]:
        """Parse names from one ``{folder/a,folder/b}`` string; safe as names contain no slashes."""
        if not entries:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        folder = paths[0].toString().rpartition("/")[0]
        return f",{joined_paths[1:-1]}".split(f",{folder}/")[1:]

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def _path(self, name: str):
        return self._new_path(self._root, name)


class UniqueFolder(Folder):
    """A directory with a newly generated unique name, which makes it safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{generate_unique_name()}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


class TemporaryFolder(UniqueFolder):
    """A temporary directory that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "tillhouse-")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
