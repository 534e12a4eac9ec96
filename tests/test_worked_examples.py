"""Tests that compare jobs on small sales datasets against hand-calculated results."""

import math

import pytest

from deedlens.plans import combinations, price_drivers, price_matrix, quality, screening
from deedlens.sources.tables import read_sales, read_table
from tests.compare import assert_rows


def test_transposed_matrix_keeps_null_and_outlier_grades_and_years(
    spark, dir_of, empty_dir
):
    cells = [
        (7, 1951, 1.0),
        (7, 1959, 3.0),
        (None, 1950, 5.0),
        (14, 2031, 7.0),
        (7, None, 9.0),
    ]
    sales = [
        dict(zip(("grade", "yr_built", "price"), cell), sale_id=1) for cell in cells
    ]
    transposed = price_matrix.decade_prices_by_grade(spark, dir_of(sales))
    assert transposed.columns == ["decade", "no_grade", "grade7", "grade14"]
    assert_rows(
        transposed,
        [(None, None, 9.0, None), (1950, 5.0, 2.0, None), (2030, None, None, 7.0)],
    )
    assert price_matrix.decade_prices_by_grade(spark, empty_dir).isEmpty()


def test_column_report_reflects_file_schema(spark, table, tmp_path):
    df = table("sale_id int, garage string", [(1, None), (2, "double")])
    df.write.parquet(str(tmp_path / "house_sales.parquet"))
    expected = [("sale_id", 1, "int", True, 0), ("garage", 2, "string", True, 1)]
    assert_rows(quality.column_report(spark, str(tmp_path)), expected)


def test_correlations_include_all_null_features(spark, dir_of):
    sales = [{"sale_id": n, "price": 10.0 - n, "grade": n} for n in range(3)]
    result = price_drivers.unfilled_correlations(spark, dir_of(sales)).collect()
    assert len(result) == 18
    selected_rows = [row for row in result if row.feature in ("grade", "view")]
    assert_rows(selected_rows, [("grade", 3, -1.0), ("view", 0, None)])


@pytest.mark.parametrize("parts", [1, 7])
def test_tails_are_exact_for_high_cardinality_combinations(spark, tmp_path, parts):
    sales = spark.range(1, 70_001, 1, parts).selectExpr(
        "int(id) sqft_living", "double(id) price"
    )
    sales.write.parquet(str(tmp_path / "house_sales.parquet"))
    result = combinations.extreme_groups(spark, str(tmp_path)).select("sqft_living")
    assert_rows(result, [(n,) for n in (*range(1, 701), *range(69_300, 70_001))])


def test_screening_deduplicates_valid_sales_and_is_idempotent(spark, dir_of, tmp_path):
    rows = [(1, 1000.0, math.nan)] * 3 + [
        (2, 5e5, math.nan),
        (2, 5e5, None),
        (2, 5e5, None),
    ]
    rows += [
        (3, None, None),
        (4, 999.0, 1.0),
        (5, 2e5, 1.0),
        (6, None, 1.0),
        (6, 5.0, 1.0),
    ]
    data_dir = dir_of([dict(zip(("sale_id", "price", "lat"), row)) for row in rows])
    expected = [
        (1, 3, "kept"),
        (5, 1, "kept"),
        (3, 1, "no_price"),
        (4, 1, "token_price"),
    ]
    expected += [(*row, "conflicting_id") for row in [(2, 1), (2, 2), (6, 1), (6, 1)]]
    for _ in range(2):
        screened = screening.clean_sales(spark, data_dir, str(tmp_path))
        assert_rows(screened.select("sale_id", "copy_count", "status"), expected)

    output_dir = str(tmp_path / "clean_sales")
    quarantine = read_table(spark, output_dir, "quarantine")
    assert_rows(quarantine.select("sale_id", "copy_count", "status"), expected[2:])
    rescreened = screening.screen(read_sales(spark, output_dir)).select(
        "sale_id", "copy_count", "status"
    )
    assert_rows(rescreened, [(1, 1, "kept"), (5, 1, "kept")])


def test_row_count_mismatch_prevents_publishing(
    spark, uniform_dir, tmp_path, monkeypatch
):
    screen = screening.screen
    monkeypatch.setattr(screening, "screen", lambda sales: screen(sales.limit(2)))
    with pytest.raises(RuntimeError, match="in all"):
        screening.clean_sales(spark, uniform_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())
