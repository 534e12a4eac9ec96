"""Effect sizes: how much of a column's variance is explained by grouping features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from deedlens.concurrency import ensure_min_parallelism
from deedlens.functions.sql import array, with_sql_columns, double, quote, summarize
from deedlens.functions.statistics import sample_std_dev
from deedlens.operators.moments import moment_aggregates, pool_moments
from deedlens.operators.ordering import with_running_total
from deedlens.operators.quantiles import drop_missing
from deedlens.operators.reshape import slot_name, stack_columns
from deedlens.operators.summaries import fill_missing_slots


def one_way_anova(
    df: DataFrame, keys: Sequence[str], factor: str, value: str
) -> DataFrame:
    """Run a one-way ANOVA by ``factor`` within each group.

    ``level_spread`` is the sample standard deviation of the level means. ``level_spread``,
    ``explained_share`` and ``f_statistic`` are null for a single level. The last two are also
    null when the variance is zero.
    """
    valid_df = drop_missing(df, value)
    levels_df = summarize(
        valid_df, [*keys, factor], n="count(*)", **moment_aggregates(quote(value))
    )
    pooled_df = pool_moments(
        levels_df,
        keys,
        level_count="count(*)",
        level_spread=sample_std_dev("mean_y"),
        between="IF(count(*) > 1, sum(n * shift_y * shift_y), NULL)",
        within="sum(ss_y)",
    )
    return pooled_df.selectExpr(
        *map(quote, keys),
        "n AS value_count",
        "level_count",
        "level_spread",
        "try_divide(between, ss_y) AS explained_share",
        "try_divide(between * (n - level_count), within * (level_count - 1)) AS f_statistic",
    )


def pair_effects(
    df: DataFrame,
    features: Sequence[str],
    value: str,
    bundles: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Compute the fraction of variance explained by grouping on each pair of features.

    ``adjusted_share`` corrects for the variance that the same number of groups would explain by
    chance. ``bundles`` lists feature sets with low combined cardinality. It is a performance hint
    and does not affect the result.
    """
    valid_df = drop_missing(df, value)
    overall = summarize(
        valid_df, n="count(*)", **moment_aggregates(quote(value))
    ).first()
    pairs = list(combinations(features, 2))
    features_a, features_b = zip(*pairs)
    feature_sets = [
        *bundles,
        *([name] for name in features if not any(name in b for b in bundles)),
    ]
    grouping_sets = [
        [*left, *right] for left, right in combinations(feature_sets, 2)
    ] or feature_sets
    centred_df = with_sql_columns(
        ensure_min_parallelism(valid_df),
        _excess=f"{quote(value)} - {double(overall.mean_y)}",
    )
    groups_df = summarize(
        _aggregate_pair_cells(centred_df, pairs, grouping_sets),
        ["slot", "a", "b"],
        between="sum(excess) * sum(excess) / sum(n)",
    )
    effects_df = summarize(
        groups_df,
        ["slot"],
        group_count="count(*)",
        explained_share=f"try_divide(sum(between), {double(overall.ss_y)})",
    )
    dof_correction = f"try_divide({overall.n} - 1, {overall.n} - group_count)"
    return fill_missing_slots(effects_df, len(pairs)).selectExpr(
        f"{slot_name(features_a)} AS feature_a",
        f"{slot_name(features_b)} AS feature_b",
        "coalesce(group_count, 0) AS group_count",
        "explained_share",
        f"1 - (1 - explained_share) * {dof_correction} AS adjusted_share",
    )


def quantile_bin_means(
    df: DataFrame, features: Sequence[str], target: str, num_bins: int = 10
) -> DataFrame:
    """Compute the target mean per equal-frequency bin of each feature. Ties share a bin."""
    long_df = drop_missing(
        stack_columns(drop_missing(df, target), features, [target]), "value"
    )
    sums_df = summarize(
        long_df, ["slot", "value"], weight="count(*)", total=f"sum({quote(target)})"
    )
    binned_df = with_sql_columns(
        with_running_total(sums_df, ["slot"], "value", "weight"),
        band=f"int(1 + {num_bins} * weight_before DIV weight_total)",
    )
    bin_stats_df = summarize(
        binned_df,
        ["slot", "band"],
        value_count="sum(weight)",
        min_value="min(value)",
        max_value="max(value)",
        mean="sum(total) / sum(weight)",
    )
    return bin_stats_df.selectExpr(
        f"{slot_name(features)} AS feature", "* EXCEPT (slot)"
    )


def _aggregate_pair_cells(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    grouping_sets: Sequence[Sequence[str]],
) -> DataFrame:
    """Compute partial counts ``n`` and ``_excess`` sums for each pair's values ``a`` and ``b``.

    Each row is replicated once per grouping set. A pair is rolled up from the first grouping set
    that contains both of its features.
    """
    keys = [f"key{index}" for index in range(max(map(len, grouping_sets)))]
    features = list(
        dict.fromkeys(name for grouping_set in grouping_sets for name in grouping_set)
    )
    exploded_df = df.selectExpr(
        "_excess", f"{array(f'double({quote(name)})' for name in features)} AS values"
    ).selectExpr("*", f"explode({array(range(len(grouping_sets)))}) AS grouping")

    def key_sql(index: int) -> str:
        indices = (
            features.index(names[index]) if index < len(names) else -1
            for names in grouping_sets
        )
        return f"get(values, {array(indices)}[grouping])"

    keyed_df = with_sql_columns(
        exploded_df, **{name: key_sql(index) for index, name in enumerate(keys)}
    )
    cells_df = summarize(
        keyed_df, ["grouping", *keys], n="count(*)", excess="sum(_excess)"
    )

    pairs_by_set = [[] for _ in grouping_sets]
    for slot, pair in enumerate(pairs):
        set_index = next(
            i for i, names in enumerate(grouping_sets) if set(pair) <= set(names)
        )
        pairs_by_set[set_index].append(
            array([slot, *map(grouping_sets[set_index].index, pair)])
        )
    pair_lookup = array(array(set_pairs, "array<int>") for set_pairs in pairs_by_set)
    pairs_df = with_sql_columns(
        cells_df, values=array(keys), use=f"explode({pair_lookup}[grouping])"
    )
    return with_sql_columns(
        pairs_df, slot="use[0]", a="values[use[1]]", b="values[use[2]]"
    )
