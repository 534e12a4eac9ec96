"""Hedonic price model: log price = house features + zipcode effect + quarterly market level.

Any house can be scored: missing features are imputed with the training mean, unseen zipcodes have
zero effect, and market levels are forward-filled over quarters with no training sales.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame

from deedlens.concurrency import run_in_parallel
from deedlens.functions.calendar import quarter_number
from deedlens.functions.sql import array, with_sql_columns, double, summarize
from deedlens.models.linear import LinearFit, fit_ridge
from deedlens.operators.additive import fit_additive_effects
from deedlens.operators.joins import lookup_join
from deedlens.operators.reshape import collect_axis_values
from deedlens.operators.scatter import Scatter, scatter
from deedlens.plans.preparation import filter_market_sales
from deedlens.scratch import materialize

TERMS = {
    "x_size": "coalesce(ln(sqft_living), ln(bigint(sqft_above) + nvl(sqft_basement, 0)))",
    "x_lot": "ln(sqft_lot)",
    "x_grade": "grade",
    "x_condition": "condition",
    "x_bathrooms": "bathrooms",
    "x_view": "view",
    "x_waterfront": "waterfront",
    "x_built": "yr_built",
    "x_built_squared": "pow(yr_built - 1960D, 2)",
    "x_renovated": "int(yr_renovated > yr_built)",
}

# Coefficients are estimated within (zipcode, quarter) cells, so that location premiums aren't
# attributed to features such as house size. Between-cell variation keeps a small weight, which
# stabilizes the fit when most cells contain a single sale.
_BETWEEN_WEIGHT = 0.05
_PENALTY = 1e-4

# Pseudocounts, in sales, that shrink zipcode effects towards 0 and smooth adjacent quarters.
_ZIPCODE_SHRINKAGE = 1.0
_QUARTER_SMOOTHING = 50.0


@dataclass(frozen=True)
class HedonicModel:
    """A fitted model. All parameters, including imputation values, come from training data only."""

    filled_terms: Mapping[str, str]
    training: Scatter
    fit: LinearFit
    zipcode_effects: DataFrame
    quarter_levels: Mapping[int, float]
    zipcode_sizes: DataFrame

    @classmethod
    def train(
        cls, sales: DataFrame, terms: Mapping[str, str] = TERMS
    ) -> "HedonicModel | None":
        """Fit the model on market sales with a sale date, or return None if there are none."""
        sales = filter_market_sales(sales, "sale_date")
        mean_exprs = {name: f"nvl(avg({sql}), 0)" for name, sql in terms.items()}
        stats = summarize(sales, n="count(*)", **mean_exprs).first()
        if not stats.n:
            return None
        imputed = {
            name: f"nvl({sql}, {double(stats[name])})" for name, sql in terms.items()
        }
        df = with_sql_columns(
            sales, log_price="ln(price)", quarter=quarter_number("sale_date"), **imputed
        )

        columns = ["log_price", *terms]
        cell_means = {column: f"avg({column})" for column in columns}
        cells = summarize(df, ["zipcode", "quarter"], weight="count(*)", **cell_means)
        total, cells = run_in_parallel(
            sales.sparkSession, lambda: scatter(df, columns), lambda: materialize(cells)
        )
        between = scatter(cells, columns, "weight").products
        within = replace(
            total, products=total.products - (1 - _BETWEEN_WEIGHT) * between
        )
        fit = fit_ridge(within, _PENALTY)

        quarters = collect_axis_values(cells, "quarter")
        residuals = with_sql_columns(cells, value=f"log_price - {fit.sql()}")
        effects = fit_additive_effects(
            residuals,
            "zipcode",
            "quarter",
            quarters,
            _ZIPCODE_SHRINKAGE,
            _QUARTER_SMOOTHING,
        )
        zipcode_sizes = summarize(cells, ["zipcode"], _sales="sum(weight)")
        return cls(imputed, total, fit, *effects, zipcode_sizes)

    def predict(
        self, houses: DataFrame, output_col: str, date_col: str = "sale_date"
    ) -> DataFrame:
        """Add the predicted median price as of ``date_col``, clipped to the training range."""
        features = with_sql_columns(
            lookup_join(houses, self.zipcode_effects, ["zipcode"]), **self.filled_terms
        )
        log_price = (
            f"{self.fit.sql()} + nvl(key_effect, 0) + {self._market_level(date_col)}"
        )
        lower_bound = double(self.training.low[0])
        upper_bound = double(self.training.high[0])
        price = f"exp(least(greatest({log_price}, {lower_bound}), {upper_bound}))"
        return with_sql_columns(features, **{output_col: price}).select(
            *houses.columns, output_col
        )

    def left_out_errors(self, train_df: DataFrame, output_col: str) -> DataFrame:
        """Add each training sale's log-price residual under a leave-one-out zipcode effect.

        The effect is a shrunken mean, so leaving out a sale simply scales up its residual.
        """
        joined = lookup_join(
            self.predict(train_df, output_col),
            materialize(self.zipcode_sizes),
            ["zipcode"],
        )
        smoothed_count = f"(_sales + {double(_ZIPCODE_SHRINKAGE)})"
        residual = (
            f"ln(price / {output_col}) * {smoothed_count} / ({smoothed_count} - 1)"
        )
        return with_sql_columns(joined, **{output_col: residual}).drop("_sales")

    def _market_level(self, date_col: str) -> str:
        """Return SQL for the market level at ``date_col``; null dates use the latest quarter."""
        first = min(self.quarter_levels)
        last = max(self.quarter_levels)
        levels = accumulate(
            range(first + 1, last + 1),
            lambda prev_level, quarter: self.quarter_levels.get(quarter, prev_level),
            initial=self.quarter_levels[first],
        )
        index_expr = f"greatest(least({quarter_number(date_col)}, {last}) - {first}, 0)"
        return f"{array(map(double, levels))}[{index_expr}]"
