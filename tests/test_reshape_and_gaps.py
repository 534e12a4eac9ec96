"""Tests for pivoting, unpivoting, transposing and gap filling."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedlens.operators import reshape
from deedlens.operators.gaps import BACKWARD, FORWARD, fill_across_columns, fill_gaps
from tests.compare import assert_rows

CELLS_SCHEMA = "k int, y int, v double"
DIRECTIONS = [[BACKWARD], [FORWARD], [BACKWARD, FORWARD], [FORWARD, BACKWARD]]
MATRICES = st.dictionaries(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 4]), st.sampled_from([None, -3, 0, 1, 2, 7, 50])
    ),
    st.sampled_from([None, None, 0.0, 1.5, 8.0, 20.0]),
    min_size=6,
)


def find_fill_value(series, step, directions):
    observed_steps = [
        pos for pos, value in series.items() if pos is not None and value is not None
    ]
    nearest = {
        BACKWARD: min((pos for pos in observed_steps if pos >= step), default=None),
        FORWARD: max((pos for pos in observed_steps if pos <= step), default=None),
    }
    source_step = next((nearest[d] for d in directions if nearest[d] is not None), None)
    return (None, None) if source_step is None else (series[source_step], source_step)


@pytest.mark.parametrize("directions", DIRECTIONS)
@given(MATRICES)
def test_fill_gaps_uses_nearest_observed_value(table, directions, cells):
    steps = {step for _, step in cells if step is not None}
    expected = [
        (
            key,
            step,
            *find_fill_value(
                {y: v for (k, y), v in cells.items() if k == key}, step, directions
            ),
        )
        for key in {key for key, _ in cells}
        for step in steps
    ]
    df = table(CELLS_SCHEMA, [(*cell, value) for cell, value in cells.items()])
    assert_rows(fill_gaps(df, ["k"], "y", "v", directions), expected)


def test_fill_gaps_is_idempotent(table):
    cells = table(
        CELLS_SCHEMA,
        [(1, 1, 5.0), (1, 4, 6.0), (2, 1, None), (None, 2, 7.0), (3, 9, 0.0)],
    )
    filled = fill_gaps(cells, ["k"], "y", "v").drop("source")
    assert_rows(fill_gaps(filled, ["k"], "y", "v").drop("source"), filled.collect())


@pytest.mark.parametrize(
    ("directions", "expected"),
    [
        ([BACKWARD], (10, 10, 0, 0, None)),
        ([FORWARD], (None, 10, 10, 0, 0)),
        ([BACKWARD, FORWARD], (10, 10, 0, 0, 0)),
        ([FORWARD, BACKWARD], (10, 10, 10, 0, 0)),
    ],
)
def test_fill_across_columns_preserves_key_column(table, directions, expected):
    rows = [(None, None, 10, None, 0, None), (7, None, None, None, None, None)]
    wide_df = table("k int, a int, b int, c int, d int, e int", rows)
    assert_rows(
        fill_across_columns(wide_df, list("abcde"), directions),
        [(None, *expected), rows[1]],
    )


def test_fill_gaps_rejects_unknown_direction(table):
    with pytest.raises(ValueError):
        fill_gaps(table(CELLS_SCHEMA, []), ["k"], "y", "v", ["sideways"])


def test_pivot_orders_columns_numerically_with_null_first(table):
    cells = table(
        CELLS_SCHEMA, [(1, 10, 1.0), (1, 10, 3.0), (1, 9, 5.0), (2, None, 3.0)]
    )
    wide_df = reshape.pivot_mean(cells, "k", "y", "v")
    assert wide_df.columns == ["k", "null", "9", "10"]
    assert_rows(wide_df, [(1, None, 5.0, 2.0), (2, 3.0, None, None)])
    expected_series = [(1, 9, 5.0), (1, 10, 2.0), (2, 9, None), (2, 10, None)]
    assert_rows(reshape.to_series(wide_df, ["k"], "y", "v"), expected_series)


def test_transpose_round_trips(table):
    rows = [("north", 1.0, None), ("south", 3.0, 4.0)]
    transposed = reshape.transpose(
        table("k string, a double, b double", rows), "k", "column"
    )
    assert transposed.columns == ["column", "north", "south"]
    assert_rows(reshape.transpose(transposed, "column", "k"), rows)


def test_oversized_axis_or_row_raises_instead_of_truncating(spark, table):
    with pytest.raises(ValueError):
        reshape.collect_axis_values(spark.range(6), "id", limit=5)
    with pytest.raises(ValueError):
        reshape.transpose_to_lists(
            table(CELLS_SCHEMA, []), "k", "y", "v", reshape.MAX_LIST_KEYS + 1
        )
