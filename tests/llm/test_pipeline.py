import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from clickloom.workspace import materialize
from tests.llm.support import corpus, replace_words, generate_text


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    item = generate_text("item", 30)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    clean = [(n, generate_text(n, 100)) for n in range(70)]
    clean += [
        (None, generate_text("no id", 100)),
        (70, generate_text("long", 30_000), None, None),
    ]
    low_quality = [
        (100, None),
        (101, ""),
        (102, generate_text(102, 100).upper().replace(" ", "!! ")),
    ]
    duplicates = [clean[0], (200, clean[1][1]), (201, replace_words(clean[2][1], [50]))]
    contaminated = [(300, f"{generate_text(300, 70)} {replace_words(item, [15])}")]
    docs_df = corpus(spark, clean + low_quality + duplicates + contaminated)

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    *stage_dfs, index_df = results[1:]
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    *filtered_ids, mixed_ids = [
        sorted((row.doc_id for row in df.collect()), key=str) for df in stage_dfs
    ]
    expected = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert filtered_ids == [
        sorted((row[0] for row in rows), key=str) for rows in expected
    ]
    assert set(mixed_ids) <= set(filtered_ids[-1]) and mixed_ids != filtered_ids[-1]
    assert {doc_id for row in index_df.collect() for doc_id in row.doc_ids} == set(
        mixed_ids
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": ["item"]}), tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
