import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.mcd import chi_square_quantile, fit_mcd
from clickloom.llm.quality import drop_low_quality, evaluate_quality
from clickloom.llm.queries import quality_verdicts
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
    generate_text,
    table,
    write_documents,
)
from tests.support import assert_rows, make_df


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_mcd_is_robust_to_large_outlier_cluster(spark, salting):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 80, 0], [80, 100, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([5, -5, 2], covariance, 3000)
    outliers = rng.normal([40, -40, 2], 2, (1200, 3))
    groups = {"mixed": np.vstack([inliers, outliers]), "shifted": inliers + 1000}
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = make_df(spark, "group string, point array<double>", rows)
    expected_precision = np.linalg.inv(covariance + np.eye(3))[np.triu_indices(3)]
    estimates = fit_mcd(points_df, 3).collect()
    assert len(estimates) == 2
    for row in estimates:
        shift = 1000 * (row.group == "shifted")
        assert np.array(row.center) - shift == pytest.approx([5, -5, 2], abs=0.7)
        assert row.precision == pytest.approx(expected_precision, rel=0.2, abs=1e-3)


def test_sample_verdicts_match_sql_spec_and_quality_labels(spark, sample):
    result = quality_verdicts(spark, sample).toArrow()
    assert_matches_sql(result, sample, "quality_base_rules")
    kept_by_doc_id = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [row for row in table(sample, "labels") if row["doc_id"] in kept_by_doc_id]
    assert (
        np.mean([kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"]])
        > 0.99
    )
    assert (
        np.mean([kept_by_doc_id[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.1
    )


def test_edge_case_texts_match_sql_spec(spark, tmp_path):
    five_gram = "a b c d e"
    texts = [
        *(
            None,
            "",
            " \n\t",
            "one",
            five_gram,
            "a a a a a",
            "a a a a a a",
            f"{five_gram} x {five_gram} y a b c d",
        ),
        *(
            "x\nx\n \n \nx\r\nx\n",
            "😀 é é #*$%&|<>!",
            f"{five_gram} {generate_text(1, 40)} {five_gram}",
        ),
        f"{generate_text('long', 4_000)} {generate_text('long', 300)}",
    ]
    source = write_documents(tmp_path, texts)
    result = quality_verdicts(spark, source).toArrow()
    assert_matches_sql(result, source, "quality_base_rules")
    assert all(row["kept"] != row["base_failed"] for row in result.to_pylist())


def test_quality_is_evaluated_relative_to_document_group(spark):
    rows = [(doc_id, generate_text(doc_id, 100), "en", "web") for doc_id in range(150)]
    rows += [
        (doc_id, generate_text(doc_id, 100).upper(), None, "telegrams")
        for doc_id in range(200, 260)
    ]
    cases = {
        1000: (str.upper, "en", "web", False),
        1001: (str.upper, None, "telegrams", True),
        1002: (str.lower, None, "telegrams", False),
        1003: (str.upper, None, "rare source", True),
        1004: (str.upper, "rare language", None, False),
        1005: (str.lower, "rare language", None, True),
    }
    rows += [
        (doc_id, transform(generate_text(doc_id, 100)), *group)
        for doc_id, (transform, *group, _) in cases.items()
    ]
    verdicts = collect_by_doc_id(evaluate_quality(corpus(spark, rows)))
    assert {doc_id for doc_id, row in verdicts.items() if not row.kept} == {
        doc_id for doc_id, (*_, should_keep) in cases.items() if not should_keep
    }


def test_filter_preserves_duplicates_null_ids_long_texts_and_columns(spark, capsys):
    rows = [(1, generate_text(1, 50))] * 60 + [
        (None, generate_text(2, 50)),
        (2, generate_text(3, 60_000)),
        (1, None),
    ]
    docs_df = corpus(spark, rows).withColumn(
        "carried", F.create_map(F.lit("own"), "doc_id")
    )
    filtered_df = drop_low_quality(docs_df)
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df["doc_id", "text"], rows[:-1])


def test_empty_input(spark):
    assert evaluate_quality(corpus(spark, [])).count() == 0
