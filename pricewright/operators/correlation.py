"""Pearson correlations over pairwise-complete observations.

Null, NaN and infinite values are treated as missing. A row is excluded only from the affected pairs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)

from pricewright.operators import matrix_moments
from pricewright.operators.columns import (
    assemble_features,
    alias_by_position,
    require_columns,
)
from pricewright.operators.joins import N_SALT_BUCKETS
from pricewright.operators.moments import (
    MOMENTS,
    SIDE_STATS,
    merge_moments,
    compute_pair_moments,
    pearson_r,
)
from pricewright.session import ship_package
from pricewright.sources.tables import create_small_table


def column_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute moments for each pair of column indices ``a <= b`` with at least one complete observation.

    Each task pre-aggregates its rows using matrix products, so only partial moments are shuffled.
    """
    ship_package(df.sparkSession)
    schema = "a int, b int, n long, " + ", ".join(
        f"{name} double" for name in MOMENTS[1:]
    )
    partial_moments_df = assemble_features(df, names).mapInArrow(
        matrix_moments.summarise, schema
    )
    return merge_moments(partial_moments_df, ["a", "b"])


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered pair of numeric columns (``col_a``, ``col_b``) in one scan.

    The per-row cost is quadratic in the number of columns. For many indicators, see ``sparse_correlation``.
    """
    names = list(df.columns if columns is None else columns)
    upper_triangle_df = column_moments(df, names).select(
        "a", "b", "n", pearson_r().alias("r")
    )
    names_array = lit(names).cast("array<string>")
    pairs_df = (
        df.sparkSession.range(len(names))
        .select(
            col("id").cast("int").alias("i"),
            posexplode(names_array).alias("j", "col_b"),
        )
        .withColumns(
            {
                "col_a": names_array[col("i")],
                "a": least("i", "j"),
                "b": greatest("i", "j"),
            }
        )
    )
    return (
        pairs_df.join(upper_triangle_df, ["a", "b"], "left")
        .select("col_a", "col_b", "n", "r")
        .fillna({"n": 0})
    )


def target_correlations(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str] | None = None,
    categories: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n`` and ``r`` per group between the target and each ``feature``, including the target itself.

    ``categories`` maps prefixes to string columns, which are treated as if one-hot encoded. The
    indicators are never materialized, so the per-row cost is independent of cardinality.
    """
    moments_df = target_moments(df, target_col, numeric_cols, categories, by)
    if by:
        return correlations_from_moments(moments_df, by)
    return overall_correlations(
        moments_df,
        _resolve_numeric_columns(df, target_col, numeric_cols, categories, by),
    )


def target_moments(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str] | None = None,
    categories: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute feature-target moments per group, ``feature`` and ``role``. Supports streaming DataFrames.

    The role is ``target``, ``number`` or ``indicator``. An indicator's moments cover only the rows
    where it is 1.
    """
    numeric_cols, categories = (
        _resolve_numeric_columns(df, target_col, numeric_cols, categories, by),
        categories or {},
    )
    require_columns(df, [*by, *numeric_cols, *categories.values()])
    aliased_df, columns = alias_by_position(df)
    inputs = [(lit(""), columns[name].cast("double")) for name in numeric_cols]
    inputs += [(columns[name], lit(1.0)) for name in categories.values()]
    stack_args = [expr for i, pair in enumerate(inputs) for expr in (lit(i), *pair)]
    unpivoted_df = aliased_df.select(
        *(columns[name].alias(name) for name in by),
        stack(lit(len(inputs)), *stack_args).alias("input", "value", "x"),
        columns[target_col].cast("double").alias("y"),
    )
    is_numeric = col("input") < len(numeric_cols)
    moments_df = compute_pair_moments(
        unpivoted_df.filter(isnotnull("value")), [*by, "input", "value"]
    )
    feature_prefixes = [*numeric_cols, *(f"{prefix}_" for prefix in categories)]
    feature = concat(get(lit(feature_prefixes), col("input")), "value")
    role = (
        when(col("input") == 0, "target")
        .when(is_numeric, "number")
        .otherwise("indicator")
    )
    return moments_df.select(
        *by, feature.alias("feature"), role.alias("role"), *MOMENTS
    )


def leave_each_fold_out(
    moments_df: DataFrame, fold_col: str, n_folds: int
) -> DataFrame:
    """For each fold, merge the ``target_moments`` of all other folds."""
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col(fold_col))
    return merge_moments(
        moments_df.withColumn(fold_col, explode(other_folds)),
        [fold_col, "feature", "role"],
    )


def correlations_from_moments(
    moments_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute correlations from ``target_moments`` output, which has one row per group and encoded feature."""
    moments_df = _with_target_moments(moments_df, by)
    n_ones, n = col("n"), col("all.n")
    mean_diff = col("y_min") - col("all.y_min") + col("y_mean") - col("all.y_mean")
    indicator_moments = {
        "n": n,
        "x_min": (n_ones == n).cast("double"),
        "x_max": (n_ones > 0).cast("double"),
        "x_squares": try_divide(n_ones, n) * (n - n_ones),
        "products": n_ones * mean_diff,
        **{f"y_{stat}": col(f"all.y_{stat}") for stat in SIDE_STATS},
    }
    is_indicator = col("role") == "indicator"
    full_moments_df = moments_df.withColumns(
        {
            name: when(is_indicator, expr).otherwise(col(name))
            for name, expr in indicator_moments.items()
        }
    )
    return full_moments_df.select(*by, "feature", "n", pearson_r().alias("r"))


def overall_correlations(
    moments_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute correlations from ungrouped ``target_moments``, including ``numeric_cols`` even for empty input."""
    defaults_df = create_small_table(
        moments_df.sparkSession,
        [(name, 0) for name in numeric_cols],
        "feature string, n long",
    )
    correlations_df = correlations_from_moments(
        moments_df.unionByName(defaults_df, allowMissingColumns=True)
    )
    return correlations_df.groupBy("feature").agg(
        F.max("n").alias("n"), F.max("r").alias("r")
    )


def _with_target_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's target moments as the ``all`` struct column.

    Features are salted and the target row is replicated to every salt bucket, so no single task
    receives all features and the moments are computed only once.
    """
    is_target = col("role") == "target"
    feature_salt = pmod(F.hash("feature"), N_SALT_BUCKETS)
    salts = when(is_target, sequence(lit(0), lit(N_SALT_BUCKETS - 1))).otherwise(
        array(feature_salt)
    )
    target_stats = F.max(when(is_target, struct(*MOMENTS))).over(
        Window.partitionBy(*by, "_salt")
    )
    salted_df = moments_df.withColumn("_salt", explode(salts)).withColumn(
        "all", target_stats
    )
    return salted_df.filter(col("_salt") == feature_salt).drop("_salt")


def _resolve_numeric_columns(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str] | None,
    categories: Mapping[str, str] | None,
    by: Sequence[str],
) -> list[str]:
    """Return the target followed by ``numeric_cols``, which defaults to all non-grouping, non-categorical columns."""
    if numeric_cols is None:
        numeric_cols = [
            name
            for name in df.columns
            if name not in [*by, *(categories or {}).values()]
        ]
    return [target_col, *(name for name in numeric_cols if name != target_col)]
