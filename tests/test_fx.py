"""FX table and rent index rules on small made-up observations."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sandgrid.plans import fx, market, rent_index

OBS = "series_id string, obs_date date, value double, vintage_date date"


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


def _all_series(month, value=2.0, vintage=None):
    vintage = vintage or month
    return [(code, month, value, vintage) for code, _ in fx.SERIES]


def test_months_sort_by_date_not_by_label_and_the_peg_is_fixed(spark):
    rows = _all_series(dt.date(2020, 10, 1)) + _all_series(dt.date(2020, 2, 1))
    out = fx.fx_monthly(_obs(spark, rows), start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 1)).collect()
    assert [(r.Date, r.Year, r.Month) for r in out] == [("2/1/20", 2020, "February"), ("10/1/20", 2020, "October")]
    assert all(r.USD_AED == 3.673 and r.USD_EUR == 0.5 and r.USD_JPY == 2.0 for r in out)


def test_latest_vintage_wins_and_gaps_stay_null(spark):
    m = dt.date(2021, 3, 1)
    rows = _all_series(m, 4.0, dt.date(2021, 4, 1)) + [("EXUSEU", m, 5.0, dt.date(2021, 6, 1)),
                                                      ("EXJPUS", dt.date(2021, 4, 1), None, dt.date(2021, 5, 1))]
    out = {r.Date: r for r in fx.fx_monthly(_obs(spark, rows), start=dt.date(2021, 1, 1), end=dt.date(2021, 12, 1)).collect()}
    assert out["3/1/21"].USD_EUR == 0.2 and out["3/1/21"].USD_JPY == 4.0
    assert out["4/1/21"].USD_JPY is None and out["4/1/21"].USD_EUR is None


def test_a_zero_rate_inverts_to_null(spark):
    rows = _all_series(dt.date(2022, 1, 1), 0.0)
    row = fx.fx_monthly(_obs(spark, rows), start=dt.date(2022, 1, 1), end=dt.date(2022, 1, 1)).first()
    assert row.USD_EUR is None and row.USD_JPY == 0.0


def test_change_and_volatility_use_calendar_neighbours(spark):
    months = [dt.date(2019, m, 1) for m in range(1, 13)] + [dt.date(2020, m, 1) for m in (1, 3)]
    rows = [r for i, m in enumerate(months) for r in _all_series(m, 1.0 + i / 10)]
    wide = fx.fx_monthly_wide(_obs(spark, rows), start=dt.date(2019, 1, 1), end=dt.date(2020, 12, 1))
    long = fx.rates_long(wide, ("JPY",))
    change = {r.month: r.pct_change for r in fx.monthly_change(long).collect()}
    assert change[dt.date(2019, 1, 1)] is None
    assert math.isclose(change[dt.date(2019, 2, 1)], 10.0)
    assert change[dt.date(2020, 3, 1)] is None  # February 2020 is absent
    vol = {r.month: (r.returns_used, r.volatility) for r in fx.rolling_volatility(long).collect()}
    assert vol[dt.date(2019, 12, 1)] == (11, None)
    used, value = vol[dt.date(2020, 1, 1)]
    assert used == 12 and value is not None


def test_rent_index_in_currencies_converts_through_the_peg(spark):
    index = spark.createDataFrame([("villas", "1/1/20", 2020, "January", 3673, 44076)],
                                  "segment string, date string, Year int, Month string, "
                                  "Average_Monthly_Rent_AED long, Average_Annual_Rent_AED long")
    loaded = rent_index.load_rent_index(index)
    wide = fx.fx_monthly_wide(_obs(spark, _all_series(dt.date(2020, 1, 1), 2.0)), start=dt.date(2020, 1, 1),
                              end=dt.date(2020, 1, 1))
    out = {r.currency: (r.monthly_rent, r.annual_rent) for r in market.rent_index_in_currencies(loaded, wide).collect()}
    assert out["USD"] == pytest.approx((1000.0, 12000.0))
    assert out["EUR"] == pytest.approx((500.0, 6000.0)) and out["JPY"] == pytest.approx((2000.0, 24000.0))
    assert set(out) == set(market.INDEX_CURRENCIES)


def test_rent_index_rolling_and_yoy_need_full_windows(spark):
    rows = [("apartments", f"{m}/1/{y % 100:02d}", y, name, 100 + i, 12 * (100 + i))
            for i, (y, m, name) in enumerate((y, m, n) for y in (2019, 2020) for m, n in enumerate(
                ["January", "February", "March", "April", "May", "June", "July", "August", "September",
                 "October", "November", "December"], start=1))]
    loaded = rent_index.load_rent_index(spark.createDataFrame(rows, "segment string, date string, Year int, "
                                        "Month string, Average_Monthly_Rent_AED long, Average_Annual_Rent_AED long"))
    roll = {r.month: (r.months_used, r.avg_12m) for r in rent_index.rolling_average(loaded).collect()}
    assert roll[dt.date(2019, 11, 1)] == (11, None)
    assert roll[dt.date(2019, 12, 1)] == (12, 105.5)
    yoy = {r.month: r.yoy_pct for r in rent_index.year_over_year(loaded).collect()}
    assert yoy[dt.date(2019, 5, 1)] is None and math.isclose(yoy[dt.date(2020, 1, 1)], 12.0)


def test_a_zero_previous_rate_gives_a_null_change(spark):
    rows = _all_series(dt.date(2022, 1, 1), 0.0) + _all_series(dt.date(2022, 2, 1), 3.0)
    wide = fx.fx_monthly_wide(_obs(spark, rows), start=dt.date(2022, 1, 1), end=dt.date(2022, 2, 1))
    change = {r.month: r.pct_change for r in fx.monthly_change(fx.rates_long(wide, ("JPY",))).collect()}
    assert change == {dt.date(2022, 1, 1): None, dt.date(2022, 2, 1): None}
