"""End-to-end tests for the operators and the corpus pipeline on directories of Parquet tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bidlake.llm import exact_dedup, queries
from bidlake.llm.fingerprints import compare_versions
from bidlake.llm.frames import read_table, settled
from bidlake.llm.mixing import mix_sources
from bidlake.session import map_concurrently
from tests.compare import assert_same_table, executed_plan
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(spark, sample_scrape, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_scrape}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(query(spark, sample_scrape).toArrow(), expected)
    assert not all(expected["kept"].to_pylist())


def test_predicts_held_out_quality_labels(spark, sample_scrape):
    scores_df = queries.quality_scores(spark, sample_scrape).where("held_out")
    rows = scores_df.join(
        read_table(spark, sample_scrape, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.quality, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] > 50 and not confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 9 * max(confusion_matrix[0, 1], 1)


def test_predicts_held_out_languages(spark, sample_scrape):
    predictions_df = queries.document_languages(spark, sample_scrape).where("held_out")
    rows = predictions_df.join(
        read_table(spark, sample_scrape, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 200


def test_mixing_and_content_sort_use_no_python_udfs(spark, sample_scrape):
    df = read_table(spark, sample_scrape, "documents")
    ranged_df = exact_dedup._assign_ranges(
        exact_dedup._with_range_key(df), exact_dedup._sample_splitters(df, 4)
    )
    sort_plan = executed_plan(exact_dedup._sorted_runs(ranged_df, 4))
    mix_plan = executed_plan(mix_sources(df, queries.STANDARD_MIX))
    assert not re.search("Python|Arrow|Pandas", sort_plan + mix_plan)
    assert [plan.count(") Exchange") for plan in (sort_plan, mix_plan)] == [1, 0]


def test_each_text_is_encoded_once(spark, sample_scrape):
    assert (
        executed_plan(queries.token_round_trips(spark, sample_scrape)).count(
            "round_trip("
        )
        == 1
    )


def test_each_text_is_fingerprinted_once(spark):
    df = make_documents_df(
        spark, [(1, "a", "b", "c")], "one_text string, other_text string"
    )
    assert executed_plan(compare_versions(df, "one", "other")).count("digest(") == 3


def test_empty_tables_return_no_rows(spark, sample_scrape, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(sample_scrape / name).empty_table(), tmp_path / name
        )

    def fingerprint_documents(spark, data_dir: Path):
        return compare_versions(read_table(spark, data_dir, "documents"))

    jobs = [
        corpus_pipeline.run,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.quality_scores,
        queries.source_mix,
        queries.page_texts,
        queries.repeated_passages,
        queries.document_languages,
        queries.token_round_trips,
        queries.exact_duplicate_groups,
        fingerprint_documents,
    ]
    assert not any(
        map_concurrently(spark, lambda job: job(spark, tmp_path).collect(), jobs)
    )


def test_each_stage_processes_previous_stage_output(spark, sample_scrape):
    labelled_df = read_table(spark, sample_scrape, "documents").join(
        read_table(spark, sample_scrape, "labels"), "doc_id"
    )
    samples = sorted(labelled_df.where("n_chars BETWEEN 1500 AND 4000").collect())
    clean_texts = list(dict.fromkeys(row.text for row in samples if row.quality))[:20]
    low_quality_text = next(row.text for row in samples if not row.quality)
    # Changing only the whitespace produces different lines but the same word shingles.
    respaced_text = "\t \t".join(clean_texts[0].split())
    rows = [
        (n, text, "en", "ab"[n % 2], len(text)) for n, text in enumerate(clean_texts)
    ]
    rows += [
        (50, low_quality_text, "en", "a", 9),
        (51, clean_texts[1], None, None, None),
        (52, respaced_text, "", "a", 9),
    ]
    rows += [rows[2], (None, None, None, None, None), (53, "", "en", "b", 0)]
    input_df = make_documents_df(
        spark, rows, "lang string, source string, n_chars bigint"
    )

    results, df = [], input_df
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = settled(stage(spark, df, str(sample_scrape)), name)
        results.append(df.collect())
    filtered, line_deduped, deduped, mixed, _ = (
        Counter(r.doc_id for r in stage_rows) for stage_rows in results
    )
    assert (filtered[50], filtered[51], filtered[2]) == (0, 1, 2)
    assert (line_deduped[51], line_deduped[52]) == (0, 1)
    assert all(
        row.n_chars == len(row.text) for row in results[1] if row.text is not None
    )
    assert not deduped[52] and all(deduped[n] == 1 for n in range(20))
    assert (
        mixed != deduped and mixed.keys() <= deduped.keys() and max(mixed.values()) <= 3
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in results[4]) == Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in results[3]
    )
