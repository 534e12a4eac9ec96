"""Model the zipcode by build-year price matrix as a location effect times a build-year effect."""

from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import with_sql_columns, double, lookup_double, summarize
from deedlens.operators.additive import fit_additive_effects
from deedlens.operators.gaps import fill_gaps
from deedlens.operators.joins import lookup_join
from deedlens.operators.reshape import collect_axis_values
from deedlens.plans.preparation import filter_market_sales
from deedlens.schema import CELL_KEYS
from deedlens.scratch import materialize
from deedlens.sources.tables import read_sales

# Hold out every fifth diagonal to evaluate the matrix completion.
HOLDOUT_CONDITION = "pmod(bigint(zipcode) + yr_built, 5) = 0"

# Cap a cell's effective sample size: cell-specific variation doesn't average out with more sales.
_MAX_CELL_WEIGHT = 20
_ZIPCODE_SHRINKAGE = 1.0
_YEAR_SMOOTHING = 1000.0


def zipcode_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's geometric mean price with the fit from zipcode and build year alone."""
    sales = filter_market_sales(read_sales(spark, data_dir), *CELL_KEYS)
    cells = materialize(
        summarize(sales, CELL_KEYS, weight="count(*)", value="avg(ln(price))")
    )
    zipcode_effects, year_effects = fit_additive_effects(
        cells, *CELL_KEYS, collect_axis_values(cells, "yr_built")
    )
    fitted = lookup_join(cells, zipcode_effects, ["zipcode"]).selectExpr(
        *CELL_KEYS,
        "weight AS sale_count",
        "exp(value) AS typical_price",
        f"exp(key_effect + {lookup_double('yr_built', year_effects)}) AS fitted_price",
    )
    return with_sql_columns(fitted, interaction_ratio="typical_price / fitted_price")


def complete_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every cell from a model fitted on the 'known' cells.

    Compare the estimate with ``observed`` in the 'hidden' (holdout) cells to evaluate imputation
    accuracy. Unlike filling from a neighbouring year, it pools all of a zipcode's training cells.
    """
    sales = filter_market_sales(read_sales(spark, data_dir), *CELL_KEYS)
    cells = materialize(
        summarize(sales, CELL_KEYS, sales="count(*)", observed="avg(price)")
    )
    years = collect_axis_values(cells, "yr_built")
    weight = f"1 / (1 / sales + 1 / {_MAX_CELL_WEIGHT})"
    train_df = with_sql_columns(
        cells.filter(f"NOT {HOLDOUT_CONDITION}"), weight=weight, value="ln(observed)"
    )
    zipcode_effects, year_effects = fit_additive_effects(
        train_df, *CELL_KEYS, years, _ZIPCODE_SHRINKAGE, _YEAR_SMOOTHING
    )
    year_effect = (
        double(None)
        if zipcode_effects.isEmpty()
        else lookup_double("yr_built", year_effects)
    )

    joined = lookup_join(cells, zipcode_effects, ["zipcode"])
    grid = fill_gaps(
        joined, ["zipcode", "key_effect"], "yr_built", "observed", steps=years
    )
    return grid.selectExpr(
        *CELL_KEYS,
        f"IF(source != yr_built, 'gap', IF({HOLDOUT_CONDITION}, 'hidden', 'known')) AS cell_kind",
        "IF(source = yr_built, observed, NULL) AS observed",
        f"exp(nvl(key_effect, 0) + {year_effect}) AS estimate",
    )
