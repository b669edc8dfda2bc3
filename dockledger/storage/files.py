"""Directory and marker file utilities built on the Hadoop FileSystem API that Spark uses."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Replaced output is archived in a directory of this name until a retention job expires it.
REPLACED_DIR = "_replaced"

# For tables that grow with order volume: high compression, with row groups that fit small splits.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024**2}

# For CSV that only Spark reads. Gzip is not splittable, so cap the number of records per file.
CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
}


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates :data:`SUCCESS_MARKER` on commit, regardless of Spark config."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class Location:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._java = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        reader = getattr(self._java, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._settings, self._path).getBlocks().size()

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._system.globStatus(self._path.suffix("/*")) or []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def folders_with(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories that contain ``file_name``."""
        statuses = self._system.globStatus(self._path.suffix(f"/*/{file_name}")) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def join_parts(self, parts_dir: "Location", header: bytes) -> None:
        """Concatenate the part files in ``parts_dir`` into this file, in order, with one header."""
        with closing(self._system.create(self._path)) as target:
            target.write(header)
            for part in parts_dir._system.globStatus(parts_dir._path.suffix("/part-*")):
                with closing(parts_dir._system.open(part.getPath())) as source:
                    source.seek(len(header))
                    source.transferTo(target)

    def take_place_of(self, path: str, archive_dir: str) -> None:
        """Move this file or directory to ``path``, archiving any existing one in ``archive_dir``."""
        target = Location(self._spark, path)
        if target.exists():
            target.set_aside(archive_dir)
        self._rename(target)

    def set_aside(self, archive_dir: str) -> None:
        """Move this file or directory to a new timestamped subdirectory of ``archive_dir``."""
        subdir = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._rename(
            Location(self._spark, f"{archive_dir}/{subdir}/{self._path.getName()}")
        )

    def _rename(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._system.createNewFile(self._path)

    def new_temporary_child(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(child)
        self._system.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(child)
        try:
            yield child.toString()
        finally:
            self._system.delete(child, True)


class Progress:
    """Tracks a job's completed steps using empty marker files."""

    _MARKER = "_DONE"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def finished(self) -> list[str]:
        """Return the sorted names of the completed steps."""
        return Location(self._spark, self._folder).folders_with(self._MARKER)

    def record(self, step: str) -> None:
        """Mark a step as complete. Call this only after all its output is written."""
        Location(self._spark, f"{self._folder}/{step}/{self._MARKER}").touch()
