import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.feistel import permute
from clickloom.llm.queries import training_shards
from clickloom.llm.shards import read_layout, read_sequences, write_training_shards
from clickloom.llm.tokenizer import Encoder, build_encoding, end_of_text, read_ranks
from tests.llm.support import corpus, generate_text, table


def read_shard_texts(shard_dir):
    """Decode the documents using only the files in ``shard_dir`` and return a count of each text."""
    layout = read_layout(shard_dir)
    slots = permute(np.arange(layout.n_sequences), layout.n_sequences, layout.seed)
    tokens = np.array(list(read_sequences(shard_dir)))[slots].ravel()
    assert set(tokens[layout.n_tokens :]) <= {layout.end_of_text}
    end_offsets = np.flatnonzero(tokens[: layout.n_tokens] == layout.end_of_text) + 1
    encoding = build_encoding(read_ranks())
    return Counter(
        encoding.decode(ids[:-1].tolist()) for ids in np.split(tokens, end_offsets)[:-1]
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    slots = permute(np.arange(size), size, key=5)
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, key=5, inverse=True).tolist() == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        permute(indices, 10_000, key=0),
        permute(indices, 10_000, key=1),
    ]
    assert np.corrcoef(permutations) == pytest.approx(np.eye(3), abs=0.05)


def test_per_word_encoding_matches_full_text_encoding():
    rng, ranks = random.Random(0), read_ranks()
    fragments = [
        *"   \n\t\x1c\x85\xa0\u2003\u2028\u3000ab1.à😀中",
        "'s",
        "'",
        "ll",
        "the",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    encoder = Encoder(ranks)
    reference_encoding = build_encoding(ranks)
    for texts in ([""], ["", ""], [" "], [generate_text("long", 5000)], random_texts):
        tokens, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*reference_encoding.encode_ordinary(text), end_of_text(ranks)]
            for text in texts
        ]
        assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == expected


def test_sample_round_trips_and_index_matches_shards(spark, sample, tmp_path):
    index = training_shards(spark, sample, destination=str(tmp_path)).collect()
    shard_dir = f"{tmp_path}/training_shards"
    docs = table(sample, "documents")
    assert read_shard_texts(shard_dir) == Counter(row["text"] for row in docs)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row["doc_id"] for row in docs
    }
    checksums = [zlib.crc32(sequence) for sequence in read_sequences(shard_dir)]
    assert sorted((row.slot, row.crc32) for row in index) == list(enumerate(checksums))


def test_edge_case_shards_are_order_independent_and_reads_are_resumable(
    spark, tmp_path
):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> 😀\0"),
        (3, generate_text(3, 30_000)),
        (3, "other"),
    ]
    rows += [(4, generate_text(4, 20), None, None)] * 9
    docs_df = corpus(spark, rows)
    options = {"sequence_length": 100, "shard_sequences": 250}
    baseline_dir = f"{tmp_path}/one"
    repartitioned_dir = f"{tmp_path}/with space and 100%"
    write_training_shards(docs_df, baseline_dir, **options)
    write_training_shards(docs_df.repartition(5), repartitioned_dir, **options)

    assert read_shard_texts(baseline_dir) == Counter(row[1] or "" for row in rows)
    shards = [path.read_bytes() for path in sorted(Path(baseline_dir).glob("*.bin"))]
    assert shards == [
        path.read_bytes() for path in sorted(Path(repartitioned_dir).glob("*.bin"))
    ]
    assert {len(shard) for shard in shards[:-1]} == {250 * 100 * 2}
    assert np.array_equal(
        list(read_sequences(baseline_dir, 333)),
        list(read_sequences(baseline_dir))[333:],
    )


def test_empty_input_writes_no_shards_and_existing_directory_is_rejected(
    spark, tmp_path
):
    shard_dir = f"{tmp_path}/shards"
    assert write_training_shards(corpus(spark, []), shard_dir).count() == 0
    assert list(read_sequences(shard_dir)) == []
    with pytest.raises(FileExistsError):
        write_training_shards(corpus(spark, []), shard_dir)
