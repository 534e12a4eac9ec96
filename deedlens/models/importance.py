"""Permutation feature importance for a non-linear price model, evaluated on holdout sales."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from deedlens.concurrency import get_shuffle_partitions
from deedlens.functions.sql import array, with_sql_columns, double, over, summarize
from deedlens.operators.joins import lookup_join
from deedlens.plans.preparation import filter_market_sales
from deedlens.schema import FEATURES, SALE_COLUMNS
from deedlens.scratch import materialize
from deedlens.sources.tables import from_rows, read_sales

FEATURE_EXPRESSIONS = {
    **{name: f"nanvl({name}, NULL)" for name in FEATURES},
    "sale_date": "unix_date(sale_date)",
}
HOLDOUT_CONDITION = "nvl(day(sale_date) >= 25, false)"
_ROW_HASH = f"xxhash64({', '.join(SALE_COLUMNS)})"
FOREST_PARAMS = {
    "numTrees": 8,
    "maxDepth": 8,
    "maxBins": 32,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.6",
    "weightCol": "copies",
    "seed": 0,
}

# The random forest samples per partition. For reproducibility, rows are partitioned and sorted by
# content, and the number of partitions depends only on the row count.
_ROWS_PER_PARTITION = 500_000
_EXTRA_PARTITIONS = 8

# Pseudocount that shrinks each zipcode's target encoding towards the overall mean.
_ZIPCODE_SHRINKAGE = 10

# Feature values are permuted within hash buckets of about this many holdout sales.
_ROWS_PER_BUCKET = 2_000

_SCHEMA = """feature string, position int, importance double, split_importance double,
             shuffled_rmse double, model_rmse double, test_count bigint"""


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features and the sale date by their permutation importance in a random forest.

    ``importance`` is the increase in log-price MSE when the feature is permuted in the holdout set
    (sales from the 25th of each month onward). ``split_importance`` is the feature's share of the
    forest's impurity reduction during training. Zipcodes are target-encoded from the training set.
    The result is empty unless both training and test sales exist.
    """
    sales = filter_market_sales(read_sales(spark, data_dir))
    sales = with_sql_columns(
        sales, label="ln(price)", held_out=HOLDOUT_CONDITION, draw=_ROW_HASH
    )
    column_exprs = {**FEATURE_EXPRESSIONS, "label": "label"}
    stats = summarize(
        sales,
        sale_count="count(*)",
        test_count="count_if(held_out)",
        **{
            name: f"avg({sql}) FILTER (WHERE NOT held_out)"
            for name, sql in column_exprs.items()
        },
    ).first()
    if stats.label is None or not stats.test_count:
        return from_rows(spark, [], _SCHEMA)

    encoding = f"sum(label - {double(stats.label)}) / (count(*) + {_ZIPCODE_SHRINKAGE})"
    encodings = materialize(
        summarize(sales.filter("NOT held_out"), ["zipcode"], level=encoding)
    )
    imputed = {
        name: f"nvl({sql}, {double(stats[name] or 0)})"
        for name, sql in FEATURE_EXPRESSIONS.items()
    }
    imputed["zipcode"] = "nvl(level, 0)"
    # Cast to float to drop the low-order digits of the means, which depend on summation order.
    feature_array = array((f"float({sql})" for sql in imputed.values()), "double")
    features = with_sql_columns(
        lookup_join(sales, encodings, ["zipcode"]), inputs=feature_array
    )
    deduped = summarize(
        features, ["draw", "label", "held_out", "inputs"], copies="count(*)"
    )
    partitioned = deduped.repartition(
        stats.sale_count // _ROWS_PER_PARTITION + _EXTRA_PARTITIONS, "draw"
    )
    dataset = materialize(partitioned.sortWithinPartitions("draw", "label", "inputs"))
    train_df = dataset.filter("NOT held_out").withColumn(
        "features", array_to_vector("inputs")
    )
    forest = RandomForestRegressor(**FOREST_PARAMS).fit(train_df)

    baseline_mse, *permuted_mses = _compute_permutation_errors(
        forest, dataset.filter("held_out"), stats.test_count
    )
    scores = zip(
        FEATURE_EXPRESSIONS, permuted_mses, forest.featureImportances.toArray()
    )
    ranked = sorted(scores, key=lambda score: (-round(score[1], 12), score[0]))
    results = [
        (
            name,
            rank,
            mse - baseline_mse,
            gain,
            mse**0.5,
            baseline_mse**0.5,
            stats.test_count,
        )
        for rank, (name, mse, gain) in enumerate(ranked, start=1)
    ]
    return from_rows(spark, results, _SCHEMA)


def _compute_permutation_errors(
    forest: RandomForestRegressionModel, test_df: DataFrame, test_count: int
) -> list[float]:
    """Compute the baseline MSE, followed by the MSE with each feature permuted, in one pass."""
    bucketed = with_sql_columns(
        test_df, bucket=f"pmod(draw, {test_count // _ROWS_PER_BUCKET + 1})"
    )
    bucketed = bucketed.repartition(
        get_shuffle_partitions(test_df.sparkSession), "bucket"
    )
    window = over(["bucket"], "draw")
    paired = with_sql_columns(
        bucketed, donor=f"nvl(lead(inputs) {window}, first(inputs) {window})"
    )

    exploded = with_sql_columns(
        paired, slot=f"explode(sequence(-1, {len(FEATURE_EXPRESSIONS) - 1}))"
    )
    permuted = array(
        f"IF(slot = {i}, donor[{i}], inputs[{i}])"
        for i in range(len(FEATURE_EXPRESSIONS))
    )
    vectors = with_sql_columns(exploded, inputs=permuted).withColumn(
        "features", array_to_vector("inputs")
    )
    mse_expr = "sum(copies * pow(prediction - label, 2)) / sum(copies)"
    errors = summarize(forest.transform(vectors), ["slot"], error=mse_expr)
    return [row.error for row in sorted(errors.collect())]
