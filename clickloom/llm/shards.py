"""Write and read token shards in training order.

Document tokens are concatenated and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot, its position in training order, and each range of slots is written to a
fixed-stride file. A trainer reads the files sequentially and can resume with a single seek.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.arrays import BatchIterator, ranges, unpack_binary
from clickloom.llm.corpus import with_running_total
from clickloom.llm.feistel import permute
from clickloom.llm.storage import (
    StagedRows,
    open_file,
    published_file,
    with_row_annotations,
)
from clickloom.llm.tokenizer import end_of_text, read_ranks, token_type, tokenize
from clickloom.sources.files import require_unused_path
from clickloom.workspace import materialize, materialize_with_metrics, scratch_scope

MANIFEST = "manifest.json"

_DICTIONARY_BYTES = 2 << 20
_DICTIONARY_ROWS = 2048
_PIECE_COMPRESSION_LEVEL = 8

_PIECE_SCHEMA = "slot long, sequence long, start int, doc_id long, tokens binary"
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a shard directory, stored as its manifest."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    token_type: str
    end_of_text: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.token_type).itemsize

    def shard_of(self, slot: int) -> str:
        return f"shard-{slot // self.shard_sequences:08d}.bin"

    def offset_of(self, slot: int) -> int:
        return slot % self.shard_sequences * self.stride


def _with_shuffle_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add a seeded sort hash to staged rows, using a row number to distinguish duplicate keys.

    Rows are numbered within each file first, so a heavily duplicated key doesn't skew one task.
    """
    running_count = F.sum("count").over(Window.partitionBy("key").orderBy("file"))
    file_counts = (
        df.groupBy("key", "file")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    file_window = Window.partitionBy("key", "file").orderBy("row")
    row_number = F.col("earlier") + F.row_number().over(file_window)
    shuffle_hash = F.xxhash64(F.lit(seed), "key", row_number).alias("draw")
    return df.join(file_counts, ["key", "file"]).select(*df.columns, shuffle_hash)


def _sample_dictionary_tokens(df: DataFrame) -> Broadcast:
    """Broadcast a token sample as a zstd dictionary, as pieces are too short to compress well alone.

    The sample only affects the shuffle size, not the contents of the shards.
    """
    prefixes = df.select(F.substring("tokens", 1, 4096)).take(_DICTIONARY_ROWS)
    content = b"".join(prefix for [prefix] in prefixes)[:_DICTIONARY_BYTES]
    return df.sparkSession.sparkContext.broadcast(content)


def _build_zstd_dictionary(typical: Broadcast) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(typical.value, zstandard.DICT_TYPE_RAWCONTENT)


def _split_at_sequence_boundaries(
    layout: ShardLayout, typical: Broadcast, batches: BatchIterator, offsets: pa.Table
) -> BatchIterator:
    """Split documents at sequence boundaries and tag each piece with its sequence's slot."""
    seq_len = layout.sequence_length
    compress = zstandard.ZstdCompressor(
        _PIECE_COMPRESSION_LEVEL, _build_zstd_dictionary(typical)
    ).compress
    for batch, annotations in with_row_annotations(batches, offsets):
        tokens, local_offsets = unpack_binary(batch["tokens"], layout.token_type)
        global_offsets = annotations["offset"]
        piece_counts = (
            (global_offsets + np.diff(local_offsets) - 1) // seq_len
            - global_offsets // seq_len
            + 1
        )
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = ranges(global_offsets // seq_len, piece_counts)
        piece_starts = np.maximum(global_offsets[row_indices], sequence_ids * seq_len)
        pieces = np.split(
            tokens,
            piece_starts - global_offsets[row_indices] + local_offsets[row_indices],
        )[1:]
        yield pa.record_batch(
            {
                "slot": permute(sequence_ids, layout.n_sequences, layout.seed),
                "sequence": sequence_ids,
                "start": (piece_starts % seq_len).astype(np.int32),
                "doc_id": batch["doc_id"].take(row_indices),
                "tokens": pa.array(map(compress, pieces), pa.binary()),
            }
        )


def _write_shards(
    layout: ShardLayout, typical: Broadcast, folder: str, batches: BatchIterator
) -> BatchIterator:
    """Stream pieces, sorted by slot and start, to shards and yield an index row per sequence."""
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.token_type
    ).tobytes()
    decompress = zstandard.ZstdDecompressor(_build_zstd_dictionary(typical)).decompress

    def write_sequences() -> Iterator[dict]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for shard, shard_pieces in groupby(
            pieces, lambda piece: layout.shard_of(piece["slot"])
        ):
            with published_file(f"{folder}/{shard}") as stream:
                for slot, group in groupby(shard_pieces, itemgetter("slot")):
                    slot_pieces = list(group)
                    content = b"".join(
                        decompress(piece["tokens"]) for piece in slot_pieces
                    )
                    padded = content + padding[len(content) :]
                    stream.write(padded)
                    yield {
                        "slot": slot,
                        "sequence": slot_pieces[0]["sequence"],
                        "shard": shard,
                        "byte_offset": layout.offset_of(slot),
                        "n_tokens": layout.sequence_length
                        * len(content)
                        // len(padded),
                        "crc32": zlib.crc32(padded),
                        "doc_ids": [piece["doc_id"] for piece in slot_pieces],
                    }

    for index_rows in batched(write_sequences(), 4096):
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def write_training_shards(
    docs: DataFrame,
    destination: str,
    *,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Write ``(doc_id, text)`` as shards of token ids and return an index with a row per sequence.

    ``destination`` must not exist yet. The shards and the Parquet index are written first, and the
    manifest last. ``vocabulary`` is the path of a ``.tiktoken`` file. Documents are packed in a
    seeded order, so the files depend on ``seed`` but not on the order or partitioning of the input.

    * Each document ends with the end-of-text id, which also pads the last sequence. A null or empty
      text produces only that id. A long text spans as many sequences as it needs.
    * Every row is written, including rows with a null id. Duplicate rows are all written, at
      independent positions. Empty input produces a manifest with no shards.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("A sequence needs a token, and a shard a sequence.")
    spark = docs.sparkSession
    folder = require_unused_path(spark, destination)
    ranks = read_ranks(vocabulary)
    with scratch_scope():
        staged = StagedRows(tokenize(docs, ranks))
        key = F.struct("doc_id", F.xxhash64("tokens").alias("fingerprint")).alias("key")
        doc_sizes, metrics = materialize_with_metrics(
            _with_shuffle_hash(
                materialize(staged.rows.select(key, "file", "row", "n_tokens")), seed
            ),
            count=F.count("*"),
            tokens=F.coalesce(F.sum("n_tokens"), F.lit(0)),
        )
        doc_offsets = with_running_total(
            doc_sizes, [], ["draw", "key"], "n_tokens", metrics["count"]
        )
        layout = ShardLayout(
            n_tokens=metrics["tokens"],
            sequence_length=sequence_length,
            shard_sequences=shard_sequences,
            token_type=token_type(ranks),
            end_of_text=end_of_text(ranks),
            seed=seed,
        )
        offsets = doc_offsets.select("file", "row", "offset")
        dictionary_tokens = _sample_dictionary_tokens(staged.rows)
        pieces = staged.visit(
            offsets,
            partial(_split_at_sequence_boundaries, layout, dictionary_tokens),
            _PIECE_SCHEMA,
        )
        shard_id = F.expr(f"int(slot div {shard_sequences})")
        index = (
            pieces.repartitionById(max(1, layout.n_shards), shard_id)
            .sortWithinPartitions("slot", "start")
            .mapInArrow(
                partial(_write_shards, layout, dictionary_tokens, folder),
                from_arrow_schema(_INDEX_SCHEMA),
            )
        )
        index.write.parquet(f"{folder}/index")
    with published_file(f"{folder}/{MANIFEST}") as stream:
        stream.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_layout(folder: str) -> ShardLayout:
    with open_file(f"{folder}/{MANIFEST}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in a shard directory in training order, starting at ``first_slot``."""
    layout = read_layout(folder)
    for shard, slots in groupby(range(first_slot, layout.n_sequences), layout.shard_of):
        with open_file(f"{folder}/{shard}") as stream:
            for slot in slots:
                content = stream.read_at(layout.stride, layout.offset_of(slot))
                yield np.frombuffer(content, layout.token_type)
