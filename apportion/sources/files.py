"""File and folder operations on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def write_parquet(rows: DataFrame, folder: str, folder_per: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new folder, compressed with Zstandard unless the session configures a codec."""
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    rows.write.partitionBy(*folder_per).parquet(folder, compression=codec)


class SharedPath:
    """A fully qualified path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._spark = spark
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, target: SharedPath) -> None:
        """Move this folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> bool:
        """Atomically create this file with ``text``. Return ``False`` if it already exists."""
        if self.exists():
            return False
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return self._system.rename(temp_path, self._path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder immediately. No-op unless this application created it as a temporary folder."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)
