from datetime import date

import numpy as np
import pytest

from monthwise.errors import MissingDataError
from monthwise.operators.reshape import conform_columns, unpivot_panel
from monthwise.operators.series import calendar_deltas
from monthwise.plans.research.performance import momentum_leaders
from monthwise.schemas import EQUITIES, ETF_UNIVERSE
from tests.builders import make_df, sorted_tuples
from tests.compare import get_physical_plan


def test_calendar_delta_is_null_when_previous_month_is_missing(spark):
    rates = [
        ("2019-04-01", 5.0),
        ("2020-02-01", 4.0),
        ("2020-04-01", 4.5),
        ("2020-05-01", None),
    ]
    deltas_df = calendar_deltas(
        make_df(spark, "ym date, rate double", rates), [], "rate"
    )
    assert sorted_tuples(deltas_df) == [("2020-04-01", 4.5, None, -0.5)]


def test_conform_columns_uses_alias_only_when_column_is_missing(spark):
    df = make_df(spark, "value double, rate double", [(1, 2)])
    assert sorted_tuples(conform_columns(df, ["rate"], {"rate": "value"})) == [(2,)]
    assert sorted_tuples(
        conform_columns(df.drop("rate"), ["rate"], {"rate": "value"})
    ) == [(1,)]
    with pytest.raises(MissingDataError, match="day"):
        conform_columns(df, ["day", "rate"])


def test_unpivots_multi_and_single_ticker_panels(spark):
    schema = "id int, `Open_^x` double, `Open_b.c` double, Close_x double"
    multi_ticker_df = make_df(spark, schema, [(1, 2, 3, 4)])
    assert sorted_tuples(unpivot_panel(multi_ticker_df, ["id"], "open")) == [
        (1, "B.C", 3),
        (1, "^X", 2),
    ]
    single_ticker_df = make_df(
        spark, "id int, Close double, Open double", [(1, 2, 3), (2, float("nan"), 3)]
    )
    assert sorted_tuples(unpivot_panel(single_ticker_df, ["id"], ticker="aaa")) == [
        (1, "aaa", 2)
    ]
    with pytest.raises(MissingDataError):
        unpivot_panel(single_ticker_df, ["id"])


def test_permuted_returns_tie_in_momentum_ranking(spark):
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 0.05, 12)
    tickers = list("ABCDEFGH")
    rows = [
        (date(2020, month, 28), ticker, 1.0, value)
        for ticker in tickers
        for month, value in enumerate(rng.permutation(returns), start=1)
    ]
    source = {
        EQUITIES.name: make_df(spark, EQUITIES, rows),
        ETF_UNIVERSE.name: make_df(
            spark, ETF_UNIVERSE, [(ticker, 0) for ticker in tickers]
        ),
    }
    leaders_df = momentum_leaders(spark, source)
    assert sorted_tuples(leaders_df, "place", "ticker") == list(
        enumerate(tickers, start=1)
    )
    assert "WindowGroupLimit" in get_physical_plan(leaders_df)
