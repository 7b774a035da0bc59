from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from bidlake.plans.records import Records
from bidlake.plans.specs import AOC_DETAILS
from bidlake.quality.round_trip import mismatch_examples, mismatches_by_column
from tests.builders import award, write_scrape


@pytest.fixture
def damaged(spark, tmp_path):
    """Return synthetic awards whose flattened columns are deliberately corrupted."""
    awards = [award(key, tender_type="Open", contract_value="₹ 5") for key in "abc"] + [
        award("d")
    ]
    converted_df = Records(spark, write_scrape(tmp_path, aoc_details=awards)).converted(
        AOC_DETAILS
    )
    return converted_df.withColumns(
        {
            "tender_type": expr(
                "decode(internal_id, 'b', NULL, 'c', 'open', tender_type)"
            ),
            "contract_value": expr("IF(internal_id >= 'c', 0, contract_value)"),
        }
    )


def test_mismatch_counts_use_null_safe_equality(damaged):
    counts = {
        row[1]: row[2:] for row in mismatches_by_column(damaged, AOC_DETAILS).collect()
    }
    clean_counts = {field.column: (4, 0, 0) for field in AOC_DETAILS.fields}
    assert counts == clean_counts | {
        "tender_type": (4, 2, 1),
        "contract_value": (4, 2, 1),
    }


def test_example_limit_does_not_affect_totals(damaged):
    examples_df = mismatch_examples(damaged, AOC_DETAILS, count=2).drop(
        "table_name", "raw_json"
    )
    assert sorted(examples_df.collect()) == [
        ("b", ["tender_type"], 1, 4),
        ("c", ["contract_value", "tender_type"], 1, 4),
    ]


def test_fresh_conversion_of_edge_cases_has_no_mismatches(spark, awkward_scrape):
    converted_df = Records(spark, awkward_scrape).converted(AOC_DETAILS)
    assert mismatch_examples(converted_df, AOC_DETAILS).isEmpty()
