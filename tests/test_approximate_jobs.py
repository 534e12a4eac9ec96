"""Tests that sketch-based and bootstrap estimates stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from deedlens.plans import distribution, quality, renovation
from deedlens.plans.preparation_sql import CLEANING_CTES
from deedlens.schema import COMBINATION_KEYS
from tests.compare import assert_rows, connect, load

DATASET_FIXTURES = ["large_dir", "awkward_dir", "blank_dir", "empty_dir"]


@pytest.fixture(params=DATASET_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, probability):
    if len(values) == 0:
        assert estimate is None
        return
    first_rank = (values < estimate).sum() + 1
    last_rank = (values <= estimate).sum()
    assert first_rank <= last_rank
    assert last_rank >= math.floor((probability - 0.0001) * len(values))
    assert first_rank <= math.ceil((probability + 0.0001) * len(values))


def group_by_zipcode(sales):
    groups = sales.groupby("zipcode", dropna=False)
    return {
        None if pd.isna(zipcode) else int(zipcode): group for zipcode, group in groups
    }


def test_column_quantiles_are_within_rank_error_bound(spark, data_dir):
    sales = load(data_dir)
    actual = distribution.column_quantiles(spark, data_dir).collect()
    assert (
        len({(row.column_name, row.percent) for row in actual}) == len(actual) == 19 * 5
    )
    for row in actual:
        values = sales[row.column_name].dropna()
        assert row.value_count == len(values)
        assert_quantile(row.quantile_value, values, row.percent / 100)


def test_price_per_sqft_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = group_by_zipcode(load(data_dir, "price IS NOT NULL AND sqft_living > 0"))
    actual = distribution.price_per_sqft_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(zipcode, len(group)) for zipcode, group in groups.items()],
    )
    for row in actual:
        price_per_sqft = groups[row.zipcode].eval("price / sqft_living")
        for name, probability in distribution.SUMMARY_QUANTILES.items():
            assert_quantile(row[name], price_per_sqft, probability)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sales = load(data_dir)
    groups = {(True, None): sales} | {
        (False, zipcode): group for zipcode, group in group_by_zipcode(sales).items()
    }
    actual = quality.distinct_houses(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row.is_total, row.zipcode]
        exact = group.house_id.nunique(), len(
            group.drop_duplicates(list(COMBINATION_KEYS))
        )
        assert row.sale_count == len(group)
        assert (row.house_count, row.combination_count) == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_bootstrap_matches_analytic_standard_error(spark, medium_dir):
    stats_sql = "SELECT avg(price), var_samp(price) / count(*) FROM flagged GROUP BY IsRenovated"
    query = f"WITH {CLEANING_CTES} {stats_sql} ORDER BY IsRenovated"
    means, variances = np.array(connect(medium_dir).sql(query).fetchall()).T
    std_error = math.sqrt(variances.sum())

    actual = renovation.bootstrap_premium(spark, medium_dir).first()
    assert actual.difference == pytest.approx(means[1] - means[0])
    assert actual.std_error == pytest.approx(std_error, rel=0.2)
    assert 1.3 < (actual.difference - actual.ci_low) / std_error < 2.7
    assert 1.3 < (actual.ci_high - actual.difference) / std_error < 2.7
    assert_rows(renovation.bootstrap_premium(spark, medium_dir), [actual])


@pytest.mark.parametrize("tables", ["uniform_dir", "empty_dir"])
def test_bootstrap_returns_nulls_when_either_group_is_missing(spark, request, tables):
    assert_rows(
        renovation.bootstrap_premium(spark, request.getfixturevalue(tables)),
        [(None,) * 4],
    )
