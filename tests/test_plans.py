"""Tests for the physical plan properties that jobs need to scale to a large scrape."""

from __future__ import annotations

import re

import pytest

from bidlake.dataset.convert import build_tree
from bidlake.plans.records import Records
from bidlake.plans.specs import TABLES
from bidlake.reports import REPORTS
from tests.compare import executed_plan


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_conversion_parses_json_once_without_shuffle_or_python_udfs(
    spark, awkward_scrape, spec
):
    plan = executed_plan(Records(spark, awkward_scrape).converted(spec))
    assert plan.count("from_json(") == bool(spec.fields)
    assert "Not(EqualTo(internal_id,test_id_1))" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_top_winners_applies_limit_before_shuffle(spark, awkward_scrape):
    plan = executed_plan(REPORTS["top_winners_by_state"](spark, awkward_scrape))
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_tree_scan_prunes_unused_columns(spark, awkward_scrape):
    tree = build_tree(spark, awkward_scrape, tables=["aoc_details"])
    plan = executed_plan(REPORTS["state_year_summary"](spark, tree))
    assert (
        "ReadSchema: struct<state:string,contract_value:double,num_bids_received:int>"
        in plan
    )


def test_explore_tenders_prunes_partitions_and_pushes_down_filters(
    spark, awkward_scrape
):
    tenders_df = REPORTS["explore_tenders"](spark, awkward_scrape, first_year=2021)
    assert all("year_label=2021" in uri for uri in tenders_df.inputFiles())
    assert "EqualTo(state,Velmora Uplands)" in executed_plan(tenders_df)
