"""Market segments of similar price, size, grade and age."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from deedlens.functions.sql import array, with_sql_columns, double, summarize
from deedlens.operators.clustering import kmeans_centres, nearest_centre
from deedlens.operators.scatter import scatter
from deedlens.plans.preparation import filter_market_sales
from deedlens.sources.tables import read_sales

NUM_SEGMENTS = 6
CLUSTER_FEATURES = {
    "z_price": "ln(price)",
    "z_size": "ln(sqft_living)",
    "z_grade": "grade",
    "z_built": "yr_built",
}


def market_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each market sale a k-means ``segment``, numbered by ascending average price."""
    sales = filter_market_sales(
        read_sales(spark, data_dir), "grade", "yr_built"
    ).filter("sqft_living > 0")
    sales = sales.select("sale_id", "price", "sqft_living", "grade", "yr_built")
    columns = list(CLUSTER_FEATURES)
    stats = scatter(with_sql_columns(sales, **CLUSTER_FEATURES), columns)
    if stats is None:
        return with_sql_columns(sales, segment="int(NULL)")

    variances = np.where(stats.varies, np.diag(stats.products) / stats.count, np.inf)
    z_score_exprs = {
        name: f"({CLUSTER_FEATURES[name]} - {double(mean)}) * {double(variance**-0.5)}"
        for name, mean, variance in zip(columns, stats.mean, variances)
    }
    points = with_sql_columns(sales, **z_score_exprs)
    centres = kmeans_centres(points, columns, segments)
    clustered = with_sql_columns(points, cluster=nearest_centre(centres, columns))

    avg_prices = summarize(clustered, ["cluster"], price="avg(price)").select(
        "price", "cluster"
    )
    segment_by_cluster = {
        row.cluster: rank
        for rank, row in enumerate(sorted(avg_prices.collect()), start=1)
    }
    segment_lookup = array(
        segment_by_cluster.get(cluster, "NULL") for cluster in range(len(centres))
    )
    return clustered.selectExpr(*sales.columns, f"{segment_lookup}[cluster] AS segment")
