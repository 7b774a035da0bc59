"""Tests for the rules that parse and clean scraped text. The malformed values are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bidlake.functions import times
from bidlake.functions.hashing import row_hash
from bidlake.functions.json_text import is_json_value, json_members
from bidlake.functions.numbers import clean_amount, clean_count, cast_text
from bidlake.functions.text import (
    firm_names,
    normal_form,
    number_shape,
    sole_firm_name,
    time_shape,
)
from bidlake.session import create_report_df


@pytest.fixture
def check(spark):
    def assert_rule_output(rule, cases: dict) -> None:
        df = create_report_df(spark, ({"text": text} for text in cases), "text string")
        assert dict(df.select("text", rule(col("text"))).collect()) == cases

    return assert_rule_output


def test_clean_amount_keeps_only_digits_dots_and_minus_signs(check):
    invalid = [
        "-",
        "--5",
        "1.2.3",
        "12-15",
        "",
        " ",
        "NaN",
        ".",
        "₹ 1,000/-",
        "५",
        None,
    ]
    parsed = {
        "₹ 20441": 20441,
        "1,00,000": 1e5,
        "Rs. 500": 0.5,
        "1e5": 15,
        "5.": 5,
        "-.5": -0.5,
    }
    check(clean_amount, {**parsed, "(500)": 500, **dict.fromkeys(invalid)})


def test_clean_count_keeps_only_digits_and_minus_signs_and_fits_int32(check):
    invalid = ["31-Mar-2026", "3000000000", "12-", "-", "", "１", None]
    parsed = {
        "12.50": 1250,
        "180 Days": 180,
        "90 days (3 months)": 903,
        "-7": -7,
        "0": 0,
    }
    check(clean_count, {**parsed, "2147483647": 2**31 - 1, **dict.fromkeys(invalid)})


def test_other_types_are_cast_without_cleaning(check):
    check(
        lambda text: cast_text(text, "bigint"),
        {"12": 12, "12 days": None, "1,200": None},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_portal_time_ignores_session_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    parsed = {
        "21-APR-2026 11:00 am": "2026-04-21 11:00:00",
        "21-Sep-2026 12:00 AM": "2026-09-21 00:00:00",
        "\t1-sep-2026 \n 12:5 PM\n": "2026-09-01 12:05:00",
        "14-Mar-2021 02:30 AM": "2021-03-14 02:30:00",
        "29-Feb-2024 1:00 PM": "2024-02-29 13:00:00",
        "21-Apr-23 11:00 AM": "0023-04-21 11:00:00",
        "10-Oct-1582 11:00 AM": "1582-10-10 11:00:00",
        "21-Apr-5023 11:00 AM": "5023-04-21 11:00:00",
    }
    invalid = [
        "21-Apr-12026 11:00 AM",
        "21-Apr--2026 11:00 AM",
        "021-Apr-2026 11:00 AM",
        "29-Feb-2026 11:00 AM",
        "21-Apr-2026 13:00 PM",
        "21-Apr-2026 00:30 AM",
        "21-Apr-2026 11:60 AM",
        "21-Sept-2026 11:00 AM",
        "21-Apr-2026\u00a011:00 AM",
        "21-Apr-2026 11:00 AM+02",
        "",
        None,
    ]
    check(
        lambda text: times.portal_time(text).cast("string"),
        parsed | dict.fromkeys(invalid),
    )


def test_dates_outside_plausible_years_are_null(check):
    years = {
        "1999": None,
        "2000": 2000,
        "2030": 2030,
        "2031": None,
        "20": None,
        "20300": None,
    }
    cases = {f"01-Jan-{year_text} 10:00 AM": year for year_text, year in years.items()}
    check(lambda text: F.year(times.sound_day(text)), cases)


def test_scrape_time_requires_fractional_seconds_and_no_suffix(check):
    base = "2026-03-08 02:30:00"
    invalid = [
        base,
        f"{base}.123456789",
        f"{base}.1+02",
        f"{base}.1\n",
        "2026-02-30 01:00:00.1",
    ]
    parsed = {f"{base}.123456": f"{base}.123456", f"{base}.10": f"{base}.1"}
    check(
        lambda text: times.scrape_time(text).cast("string"),
        parsed | dict.fromkeys(invalid),
    )


def test_strip_offset_removes_one_trailing_offset(check):
    cases = {
        "t+02": "t",
        "t-02:00": "t",
        "t+0530": "t",
        "t+02+03": "t+02",
        "t+02\n": "t+02\n",
    }
    check(times.strip_offset, cases | {"t+2": "t+2", "t+053": "t+053"})


def test_every_year_has_exactly_one_label(check):
    cases = {None: "unparsed", "1999": "pre_2000", "2000": "2000", "2030": "2030"}
    check(
        lambda year: times.year_label(year.cast("bigint")),
        cases | {"2031": "future_typo"},
    )


def test_only_plausible_years_are_split_into_quarters(check):
    cases = {
        "31-Mar-2024 11:59 PM": "2024-q1",
        "01-Apr-2024 12:00 AM": "2024-q2",
        "01-Apr-24 12:00 AM": "pre_2000",
        "soon": "unparsed",
    }
    check(lambda text: times.quarter_label(times.portal_time(text)), cases)


def test_year_range_maps_to_overlapping_partition_labels():
    assert times.labels_of_years(2020, 2021) == ["2020", "2021"]
    assert times.labels_of_years(2030, None) == ["2030", "future_typo"]
    assert times.labels_of_years(None, 1990) == ["pre_2000"]


def test_json_members_requires_single_valid_object(check):
    parsed = {
        ' {"a": " x\\u00e9 "}\n': " xé ",
        '{"a": ""}': "",
        '{"a": 512}': "512",
        '{"a": true}': "true",
        '{"a": {"b": [1]}}': '{"b":[1]}',
        '{"a": "first", "a": "second"}': "first",
    }
    null_cases = [
        '{"a": null}',
        '{"A": "x", "b": {"a": "x"}}',
        '{"a": "x", "b": "cut',
        '{"a": "x"} junk',
        '{"a": "x"}] junk',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x",}',
        "{'a': 'x'}",
        '{"a": NaN}',
        '[{"a": "x"}]',
        "",
        None,
    ]
    check(lambda text: json_members(text)["a"], parsed | dict.fromkeys(null_cases))


def test_is_json_value_accepts_any_json_type_and_rejects_malformed_text(check):
    valid = ["[]", "null", " 7 ", '"x"', "{}"]
    invalid = ["", "1,2", '1,"b":2', "[1", "<p>", None]
    check(is_json_value, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_json_members_preserves_numeric_literal_formatting(check):
    cases = {
        '{"Sum (Rs.)": 12345678.50}': "12345678.50",
        '{"Sum (Rs.)": "1.5", "b": {"Sum (Rs.)": 7.0}}': "1.5",
        '{"Sum (Rs.)": "1.5E3"}': "1.5E3",
        '{"Sum (Rs.)": -0, "Sum (Rs.)": 2}': "-0",
        '{"Sum (Rs.)":1e+5\n}': "1e+5",
        '{"Sum (Rs.)": [1.50, "2.50", {"n": 3.0}]}': '[1.50,"2.50",{"n":3.0}]',
        r'{"n": 1, "Sum (Rs.)": "say \": 1.10, \\"}': 'say ": 1.10, \\',
        '{"a": "%s", "Sum (Rs.)": 0.10}' % (r"\"1," * 100_000): "0.10",
    }
    invalid = ['{"Sum (Rs.)": 01.5}', '{"Sum (Rs.)": 1.}', '{"Sum (Rs.)": 1, 2.0: 3}']
    check(lambda text: json_members(text)["Sum (Rs.)"], cases | dict.fromkeys(invalid))


def test_normal_form_keeps_only_ascii_words(check):
    cases = {
        "J&K Bank": "J K BANK",
        " a_b--7 ": "A B 7",
        "straße": "STRA E",
        "é!": None,
    }
    check(normal_form, cases | {None: None})


def test_firm_names_are_split_on_commas_and_deduplicated(check):
    check(firm_names, {"b, A,a. ,-,": ["A", "B"], "": [], None: None})
    check(sole_firm_name, {"Karu & Co, KARU CO": "KARU CO", "a,b": None, "-": None})


def test_shapes_mask_only_ascii_letters_and_digits(check):
    check(number_shape, {"Rs. 7,500/-": "a. 9,9/-", "": ""})
    check(time_shape, {"07-Aug-19 é": "99-a-99 é"})


def test_row_hash_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_report_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == len(pairs)
