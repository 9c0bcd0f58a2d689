"""The modified license notices in this module are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import lit

from ledgersieve.llm import frames
from ledgersieve.llm.license_templates import TEMPLATES, Template
from ledgersieve.llm.licenses import PASSAGE_WORDS, scan_licenses
from ledgersieve.llm.queries import license_labels
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    sample_rows,
)
from tests.support import session_settings

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}
LICENSE_NOTICES = {
    template.label: template.text for template in TEMPLATES if template.key
}


def compute_reference_digest(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    ngrams = {
        (pos, b" ".join(words[pos : pos + size]))
        for pos in range(len(words))
        for size in (2, 3)
    }
    positions = [pos for pos, ngram in ngrams if ngram in LICENSE_PHRASES]
    labels = ",".join(
        sorted(
            {LICENSE_PHRASES[ngram] for _, ngram in ngrams if ngram in LICENSE_PHRASES}
        )
    )
    return (
        len(words),
        len(positions),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrases_match_consecutive_words(spark, documents, sample_dir, tmp_path):
    edge_cases = [
        "cc by cc by cc",
        "CC_BY",
        "all\n\nRIGHTS--reserved",
        "all rights",
        "cc\xa0by",
        "écc by",
    ]
    edge_cases += ["general public"]
    edge_cases += [
        "GENERAL PUBLİC LICENSE",
        "all rights not reserved",
        "word " * 30_000 + "cc by",
        "cc by " * 3_000,
    ]
    texts = [
        *edge_cases,
        *edge_cases,
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in sample_rows(sample_dir, "documents")),
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_key(license_labels(spark, str(tmp_path)))
    assert [rows[n][1:6] for n in range(len(texts))] == [
        compute_reference_digest(text) for text in texts
    ]
    for row in rows.values():
        assert set(row.base_labels.split(",")) <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows.values()
    }


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_modified_notices_match_across_alignment_diagonals(
    documents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    modified_notice = (
        LICENSE_NOTICES["mit"]
        .replace("any person", "any natural or legal person")
        .replace("associated ", "")
    )
    texts = [
        f"{generate_text(1, 40)} {modified_notice} {generate_text(2, 40)}",
        f"{LICENSE_NOTICES['bsd']}\n{LICENSE_NOTICES['bsd'].upper()}",
        LICENSE_NOTICES["gpl"].replace("GNU General", "GNU Lesser"),
        LICENSE_NOTICES["bsd"].replace("are permitted", "are not permitted"),
        LICENSE_NOTICES["mit"][100:],
        " ".join(reversed(LICENSE_NOTICES["mit"].split())),
    ]
    rows = collect_by_key(scan_licenses(documents(texts)))
    matches = [
        [(match.label, match.first_word, match.n_words) for match in rows[n].licenses]
        for n in range(len(texts))
    ]
    assert matches == [
        [("mit", 40, 31)],
        [("bsd", 0, 21), ("bsd", 21, 21)],
        [],
        [],
        [],
        [],
    ]
    assert 0.8 < rows[0].licenses[0].similarity < 1


def test_notice_match_is_independent_of_passage_boundaries(documents):
    modified_notice = (
        LICENSE_NOTICES["mit"]
        .replace("any person", "any natural or legal person")
        .replace("associated ", "")
    )
    offsets = [0, *range(PASSAGE_WORDS - 35, PASSAGE_WORDS + 2), 3 * PASSAGE_WORDS - 10]
    rows = collect_by_key(
        scan_licenses(
            documents(
                [
                    f"{generate_text(offset, offset)} {modified_notice}"
                    for offset in offsets
                ]
            )
        )
    )
    (baseline_match,) = rows[0].licenses
    assert [rows[n].licenses for n in range(len(offsets))] == [
        [(offset, *baseline_match[1:])] for offset in offsets
    ]


def test_non_broadcast_join_avoids_shuffling_text_and_splits_skewed_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 'text ' || id, 'CC BY') AS text"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        scanned = scan_licenses(docs, keep_text=False)
        assert sum(len(row.licenses) for row in scanned.collect()) == 20_000
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    assert scanned.columns == ["id", "n_words", "licenses"] and not re.search(
        r"\btext#", plan.split("Exchange")[0]
    )


def test_handles_custom_templates_duplicate_rows_and_column_name_collisions(documents):
    docs = documents(["Strictly PROPRIETARY.", None])
    docs = docs.withColumns(
        {name: lit("old") for name in ("row", "words", "n_words", "Licenses")}
    )
    rows = scan_licenses(
        docs.union(docs), [Template("closed", "proprietary")]
    ).collect()
    unmatched = ("old", "old", 0, [])
    matched = ("old", "old", 2, [(1, 1, 0, "closed", 1)])
    assert sorted(row[-4:] for row in rows) == [unmatched, unmatched, matched, matched]
