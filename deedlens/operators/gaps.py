"""Backward and forward fill for series, with no limit on gap length.

``directions`` lists fill methods in priority order: 'backward' uses the next observed value and
'forward' the previous one. Observed values and keys never change, and an all-null series stays null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedlens.functions.sql import array, with_sql_columns, over, quote
from deedlens.operators.reshape import collect_axis_values

BACKWARD = "backward"
FORWARD = "forward"


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    value: str,
    directions: Sequence[str] = (BACKWARD, FORWARD),
    steps: Sequence[int | None] | None = None,
) -> DataFrame:
    """Return one row per key and step of an integer axis, filling in missing values.

    ``df`` must have at most one row per key and step. ``steps`` defaults to the axis values in the
    data and must include all of them. ``source`` is the step that a row's value was taken from.

    Each observation is exploded into the steps it fills, which avoids joining to a dense grid.
    Only the sparse input is shuffled, and the rows per key in a task are bounded by the axis length.
    """
    _validate_directions(directions)
    steps = collect_axis_values(df, axis) if steps is None else steps
    steps = sorted(int(step) for step in steps if step is not None)
    steps_sql = array(steps, dict(df.dtypes)[axis])

    is_observed = f"{quote(axis)} IS NOT NULL AND {quote(value)} IS NOT NULL"
    indexed_df = df.selectExpr(
        *map(quote, keys),
        f"IF({is_observed}, {quote(axis)}, NULL) AS source",
        f"IF({is_observed}, int(array_position({steps_sql}, {quote(axis)})), NULL) AS _place",
        f"{quote(value)} AS _value",
    )
    window = over(keys, "_place NULLS LAST")
    neighbours_df = with_sql_columns(
        indexed_df,
        _previous=f"lag(_place) {window}",
        _next=f"lead(_place) {window}",
        _number=f"row_number() {window}",
    )
    # Keep one placeholder row for an all-null series so that it expands to the whole axis.
    sources_df = neighbours_df.filter("_place IS NOT NULL OR _number = 1")

    if directions[0] == BACKWARD:
        start = "coalesce(_previous + 1, 1)"
        end = f"IF(_next IS NULL, {len(steps)}, _place)"
    else:
        start = "IF(_previous IS NULL, 1, _place)"
        end = f"coalesce(_next - 1, {len(steps)})"
    dense_df = with_sql_columns(
        sources_df, _step=f"explode(slice({steps_sql}, {start}, {end} - {start} + 1))"
    )

    fill_conditions = {BACKWARD: "source >= _step", FORWARD: "source <= _step"}
    can_fill = " OR ".join(fill_conditions[direction] for direction in directions)
    return dense_df.selectExpr(
        *map(quote, keys),
        f"_step AS {quote(axis)}",
        f"IF({can_fill}, _value, NULL) AS {quote(value)}",
        f"IF({can_fill}, source, NULL) AS source",
    )


def fill_across_columns(
    wide_df: DataFrame,
    columns: Sequence[str],
    directions: Sequence[str] = (BACKWARD, FORWARD),
) -> DataFrame:
    """Fill nulls across the given columns of each row, without a shuffle.

    The query plan grows quadratically with the number of columns; use ``fill_gaps`` for long axes.
    """
    _validate_directions(directions)
    fill_exprs = {}
    for index, column in enumerate(columns):
        fallbacks = {BACKWARD: columns[index + 1 :], FORWARD: columns[:index][::-1]}
        candidates = [
            column,
            *(name for direction in directions for name in fallbacks[direction]),
        ]
        fill_exprs[column] = f"coalesce({', '.join(map(quote, candidates))})"
    return with_sql_columns(wide_df, **fill_exprs)


def _validate_directions(directions: Sequence[str]) -> None:
    if not directions or not set(directions) <= {BACKWARD, FORWARD}:
        raise ValueError(
            f"directions must be among {BACKWARD!r} and {FORWARD!r}: {directions!r}"
        )
