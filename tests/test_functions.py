"""Column functions: text standardisation, date parsing, money and ratios."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sandgrid.functions import (
    clean_text,
    date_form,
    format_date,
    format_short_date,
    invert_rate,
    month_from_name,
    month_name,
    parse_date,
    per_count,
    safe_divide,
    standardize_text,
    strip_text,
    title_case,
)


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = _one(spark, ["al barsha-south 1st", "o'neil (JVC)", "FLAT", None, "qasr élan"], title_case("s"))
    assert got == ["Al Barsha-South 1St", "O'Neil (Jvc)", "Flat", None, "Qasr Élan"]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    values = ["\t Flat\n", " Villa　", "a   b", "​x"]
    assert _one(spark, values, strip_text("s")) == ["Flat", "Villa", "a   b", "​x"]


def test_standardize_turns_null_into_nan_text_but_clean_keeps_null(spark):
    assert _one(spark, [None, " committed "], standardize_text("s")) == ["Nan", "Committed"]
    assert _one(spark, [None, " committed "], clean_text("s")) == [None, "Committed"]


def test_dotted_capital_i_does_not_start_a_new_word(spark):
    assert _one(spark, ["\u0130stanbul road", "al \u0130Z"], title_case("s")) == ["\u0130stanbul Road", "Al \u0130z"]


def test_division_by_zero_gives_null_or_an_infinity(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (1.0, 2.0), (None, 0.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, None, 0.5, None, None]
    inf = float("inf")
    assert [r[0] for r in df.select(safe_divide("a", "b", on_zero="inf")).collect()] == [inf, -inf, 0.5, None, None]


def test_text_holding_the_internal_marker_still_cleans(spark):
    assert _one(spark, ["ab￿ cd-ef"], title_case("s")) == ["Ab￿ Cd-Ef"]


LATIN = st.text(alphabet=st.sampled_from(list("abcXYZ éÉ'-1\t ")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(LATIN, min_size=1, max_size=20))
def test_clean_text_agrees_with_python_on_latin_text(spark, values):
    got = _one(spark, values, clean_text("s"))
    assert got == [v.strip().title() for v in values]
    # Cleaning is idempotent.
    assert _one(spark, got, clean_text("s")) == got


def test_dates_take_the_first_matching_form_and_need_real_dates(spark):
    values = ["2020-03-04", "4-3-2020", "3/4/2020", "2020-03-04 13:05:09", "31-2-2020", "n.d.", "3/4/20", None,
              " 2020-03-04", "2020-3-4 25:00:00", "00-00-0000", ""]
    got = _one(spark, values, format_date(parse_date("s")))
    assert got == ["03/04/2020"] * 4 + [None] * 8


def test_date_form_names_each_text_once(spark):
    values = ["2020-03-04 1:2:3", "2020-03-04", "4-3-2020", "3/4/2020", "31-02-2020", "TBD", "", None]
    got = _one(spark, values, date_form("s"))
    assert got == ["yyyy-M-d H:m:s", "yyyy-M-d", "d-M-yyyy", "M/d/yyyy", "unparsable", "unparsable", "unparsable", "null"]


def test_a_single_form_list_parses_only_that_form(spark):
    got = _one(spark, ["2020-03-04", "3/4/2020"], parse_date("s", ("M/d/yyyy",)))
    assert got == [None, dt.date(2020, 3, 4)]


def test_calendar_labels_keep_the_century_out_of_parsing(spark):
    d = dt.date(1995, 1, 1)
    df = spark.createDataFrame([(d,)], "d date")
    row = df.select(format_short_date("d"), month_name("d"), month_from_name(F.lit(1995), F.lit("January"))).first()
    assert tuple(row) == ("1/1/95", "January", d)


def test_divisions_give_null_for_zero_or_null(spark):
    df = spark.createDataFrame([(100.0, 0.0, 0), (30000.0, None, None), (30000.0, 4.0, 0), (30000.0, 4.0, 3)],
                               "a double, b double, n int")
    rows = df.select(safe_divide("a", "b"), invert_rate("b"), per_count("a", "n")).collect()
    assert [tuple(r) for r in rows] == [(None, None, 100.0), (None, None, None), (7500.0, 0.25, 30000.0),
                                        (7500.0, 0.25, 10000.0)]
