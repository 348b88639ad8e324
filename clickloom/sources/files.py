"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import time
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_RETRY_DELAYS = (0.02, 0.05, 0.1, 0.2, 0.5, 1)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_unused_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, or raise ``FileExistsError`` if it exists."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    return fs.makeQualified(hadoop_path).toString()


def is_partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    fs, partition_glob = locate(spark, f"{path}/{column}=*")
    return bool(fs.globStatus(partition_glob))


class AtomicTextFile:
    """A text file whose contents are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._files, self._path = locate(spark, path)
        self._pending = self._path.suffix(".pending")

    def read(self) -> str | None:
        """Return the file's contents, or None if it was never written."""
        # Retry because a read can occur between the writer renaming the file and its checksum.
        for delay in _RETRY_DELAYS:
            with suppress(Py4JJavaError):
                return self._read_once()
            time.sleep(delay)
        return self._read_once()

    def replace(self, text: str) -> None:
        """Overwrite the file with ``text``. An interrupted write leaves the old or new contents."""
        temp_path = self._path.suffix(".draft")
        with closing(self._files.create(temp_path, True)) as stream:
            stream.write(text.encode())
        self._rename(temp_path, self._pending)
        self._rename(self._pending, self._path)

    def sibling_folders(self) -> list[str]:
        """Return the sorted names of the file's sibling directories."""
        statuses = self._files.listStatus(self._path.getParent())
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def _read_once(self) -> str | None:
        # On some file systems, an overwriting rename takes two steps. Only the pending file
        # exists between them.
        for path in (self._path, self._pending, self._path):
            if self._files.exists(path):
                with closing(self._files.open(path)) as stream:
                    return bytes(stream.readAllBytes()).decode()
        return None

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(source, target, options)
