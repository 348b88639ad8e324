"""Files that tasks read and write themselves, on any shared file system that Arrow can reach."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import BatchIterator
from clickloom.workspace import materialize

_BATCH_ROWS = 256


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    files, location = _locate(path)
    return files.open_input_file(location)


@contextmanager
def published_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears under ``path`` only once it is complete, so a task can be run again."""
    files, location = _locate(path)
    folder, name = location.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    files.create_dir(folder)
    stream = files.open_output_stream(draft, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(draft)
        raise
    files.move(draft, location)


Visitor = Callable[[BatchIterator, pa.Table], BatchIterator]


def _read_batches_with_row_index(path: str, file: pa.Scalar) -> BatchIterator:
    first = 0
    with open_file(path) as stream:
        stored = pq.ParquetFile(stream, buffer_size=1 << 20)
        for batch in stored.iter_batches(_BATCH_ROWS, use_threads=False):
            numbers = pa.array(np.arange(first, first + len(batch), dtype=np.int32))
            files = pa.repeat(file, len(batch))
            yield batch.append_column("file", files).append_column("row", numbers)
            first += len(batch)


def with_row_annotations(
    batches: BatchIterator, notes: pa.Table
) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Pair each batch of a file with the notes on its rows, whose ``row`` then counts within it."""
    notes = notes.sort_by("row")
    columns = {name: notes[name].to_numpy() for name in notes.column_names}
    for batch in batches:
        first = batch["row"][0].as_py()
        low, high = np.searchsorted(
            columns["row"], np.int32([first, first + len(batch)])
        )
        own = {name: values[low:high] for name, values in columns.items()}
        yield batch, own | {"row": own["row"] - first}


class StagedRows:
    """Wide rows in a scratch table, to which narrow notes can be joined without moving the rows.

    In ``rows``, each has an address: the ``file`` that holds it and its ``row`` there. The address
    outlasts lost executors, and also tells equal rows apart.
    """

    def __init__(self, rows: DataFrame):
        stored = materialize(rows, compression="zstd")
        file = F.xxhash64("_metadata.file_name").alias("file")
        self.rows = stored.select(
            "*", file, F.col("_metadata.row_index").cast("int").alias("row")
        )
        self._files = stored.select(
            file, F.col("_metadata.file_path").alias("path")
        ).distinct()
        self._tasks = 2 * max(1, len(stored.inputFiles()))

    def visit(self, notes: DataFrame, visitor: Visitor, schema: str) -> DataFrame:
        """Call ``visitor`` with the batches of each file, and the ``notes`` for that ``file``."""

        def visit_file(
            key: tuple[pa.Scalar, ...], mail: BatchIterator
        ) -> BatchIterator:
            table = pa.Table.from_batches(mail)
            path = unquote(table["path"].drop_null()[0].as_py())
            own = table.drop_columns(["file", "path"]).filter(table["path"].is_null())
            yield from visitor(_read_batches_with_row_index(path, key[0]), own)

        mail = notes.unionByName(self._files, allowMissingColumns=True)
        by_file = mail.repartition(self._tasks, "file").groupBy("file")
        return by_file.applyInArrow(visit_file, schema)
