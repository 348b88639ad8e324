import pytest

from clickloom.llm.license_templates import NOTICES, LicenseTemplate
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.queries import license_scan
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
    replace_words,
    generate_text,
    write_documents,
)


def test_key_phrases_match_sql_spec_on_sample(spark, sample):
    result = license_scan(spark, sample).toArrow()
    assert_matches_sql(result, sample, "license_key_phrases")
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= set(result["labels"].to_pylist())


def test_key_phrases_match_sql_spec_on_edge_cases(spark, tmp_path):
    texts = [
        *(
            None,
            "",
            "...",
            "cc",
            "CC-BY",
            "cc by cc by cc",
            "cc cc by by",
            "ccé by",
            "cc by",
        ),
        *(
            "all rights",
            "All rights\nRESERVED; general_public/LICENSE",
            "all the rights reserved",
        ),
        f"{generate_text('long', 50_000)} all rights reserved",
    ]
    source = write_documents(tmp_path, texts)
    assert_matches_sql(license_scan(spark, source), source, "license_key_phrases")


def test_merges_and_verifies_matches_on_adjacent_alignment_diagonals(spark):
    notice = generate_text("notice", 40)
    words = notice.split()
    texts = {
        1: f"{generate_text(1, 10)} {notice.upper()} {generate_text(2, 10)}",
        2: " ".join([*words[:10], "two", "more", *words[10:25], *words[26:]]),
        3: replace_words(notice, [10, 12]),
        4: replace_words(notice, range(3, 40, 4)),
        5: " ".join(words[20:] + words[:20]),
        6: f"{notice} {notice}",
    }
    results = collect_by_doc_id(
        scan_licenses(
            corpus(spark, texts.items()), [LicenseTemplate("n", "own", notice, 0.8)]
        )
    )
    spans = {
        n: [(m.start, m.end, round(m.similarity, 3)) for m in results[n].matches]
        for n in texts
    }
    assert spans == {
        1: [(10, 50, 1)],
        2: [(0, 41, 0.925)],
        3: [(0, 40, 0.95)],
        4: [],
        5: [],
        6: [(0, 40, 1), (40, 80, 1)],
    }


def test_detects_every_notice_with_one_word_substituted(spark):
    rows = [
        (doc_id, replace_words(notice.text, [4]))
        for doc_id, notice in enumerate(NOTICES)
    ]
    results = collect_by_doc_id(scan_licenses(corpus(spark, rows)))
    for doc_id, notice in enumerate(NOTICES):
        assert notice.name in [match.name for match in results[doc_id].matches]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "none"), (None, "cc by", None, None)]
    results = scan_licenses(corpus(spark, rows)).collect()
    assert sorted((str(row.doc_id), len(row.matches)) for row in results) == [
        ("1", 0),
        ("1", 1),
        ("None", 1),
    ]
    assert scan_licenses(corpus(spark, [])).count() == 0


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(corpus(spark, []), [LicenseTemplate("blank", "blank", "...")])
