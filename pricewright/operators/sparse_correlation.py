"""Correlation matrices for a few numeric columns and any number of 0/1 indicators.

Only active indicators (those equal to 1) are processed. Correlations between indicators come from
co-occurrence counts, and those between an indicator and a numeric column from the column's sum
where the indicator is active. Per-row cost is therefore independent of the vocabulary size; only
the result is dense.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from pricewright.functions.numbers import finite_or_null
from pricewright.operators.columns import (
    alias_by_position,
    positional_names,
    require_columns,
)
from pricewright.operators.correlation import column_moments
from pricewright.operators.moments import R_DIGITS, pearson_r
from pricewright.session import get_fixed_partition_count
from pricewright.sources.scratch import checkpoint_dataframe
from pricewright.sources.tables import create_small_table


def encoded_correlation_matrix(
    df: DataFrame, numeric_cols: Sequence[str], categories: Mapping[str, str]
) -> DataFrame:
    """Compute ``correlation_matrix`` as if the categorical columns were one-hot encoded.

    ``categories`` maps each indicator prefix to a string column. ``df`` is scanned twice.
    """
    require_columns(df, [*numeric_cols, *categories.values()])
    aliased_df, columns = alias_by_position(df)
    active_indicators = array(
        *(
            concat(lit(f"{prefix}_"), columns[name])
            for prefix, name in categories.items()
        )
    )
    return _build_correlation_matrix(
        aliased_df.select(
            array_compact(active_indicators), *(columns[name] for name in numeric_cols)
        ),
        numeric_cols,
        [],
    )


def sparse_correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute ``correlation_matrix`` for a materialized table of mostly 0/1 columns."""
    aliased_df, columns = alias_by_position(df)
    values = array(*columns.values()).cast("array<double>")
    non_binary_indices = transform(
        values, lambda x, index: when(x.isNull() | ~x.isin(0, 1), index)
    )
    numeric_indices = sorted(
        index
        for (index,) in aliased_df.select(explode(array_compact(non_binary_indices)))
        .distinct()
        .collect()
    )
    numeric_cols = [df.columns[index] for index in numeric_indices]
    indicator_cols = [name for name in df.columns if name not in numeric_cols]
    active_indicators = array(
        *(when(columns[name] == 1, name) for name in indicator_cols)
    ).cast("array<string>")
    return _build_correlation_matrix(
        aliased_df.select(
            array_compact(active_indicators), *(columns[name] for name in numeric_cols)
        ),
        numeric_cols,
        indicator_cols,
    )


def _build_correlation_matrix(
    df: DataFrame, numeric_cols: Sequence[str], indicator_cols: Sequence[str]
) -> DataFrame:
    """Build the matrix from an array column of active indicator names followed by the numeric columns.

    ``indicator_cols`` are included even if they are never active.
    """
    spark = df.sparkSession
    aliases = positional_names(len(numeric_cols))
    df = df.toDF("ones", *aliases)
    pair_moments = {
        (row.a, row.b): row
        for row in column_moments(df, aliases).withColumn("r", pearson_r()).collect()
    }
    diagonal_moments = [pair_moments.get((i, i)) for i in range(len(numeric_cols))]

    agg_exprs = [count("*").alias("n")]
    for name, moments in zip(aliases, diagonal_moments):
        centred = finite_or_null(col(name).cast("double")) - (
            moments.x_min + moments.x_mean if moments else 0.0
        )
        agg_exprs += [
            count(centred).alias(f"n{name}"),
            F.sum(centred).alias(f"sum{name}"),
        ]
    pattern_stats = checkpoint_dataframe(df.groupBy("ones").agg(*agg_exprs))
    sum_exprs = [F.sum(name).alias(name) for name in pattern_stats.columns[1:]]
    totals = pattern_stats.agg(*sum_exprs).first()
    exploded_df = pattern_stats.withColumn("name", explode("ones"))

    def correlate_with_numeric(name: str, moments):
        if not moments or moments.x_min == moments.x_max:
            return lit(None).cast("double")
        n_active = col(f"n{name}").cast("double")
        co_moment = col(f"sum{name}") - n_active * totals[f"sum{name}"] / moments.n
        return try_divide(
            co_moment,
            sqrt(n_active * (moments.n - n_active) / moments.n)
            * moments.x_squares**0.5,
        )

    # Summarize each column by its ``n`` and ``r`` against every numeric column, plus its index
    # (numeric columns) or active count (indicators).
    counts = lit([moments.n if moments else 0 for moments in diagonal_moments]).cast(
        "array<long>"
    )
    declared_indicators = create_small_table(spark, zip(indicator_cols), "name string")
    indicator_stats = (
        exploded_df.unionByName(declared_indicators, allowMissingColumns=True)
        .groupBy("name")
        .agg(*sum_exprs)
    )
    numeric_correlations = array(
        *map(correlate_with_numeric, aliases, diagonal_moments)
    ).cast("array<double>")
    indicator_stats = indicator_stats.select(
        "name",
        lit(None).cast("int"),
        col("n").cast("double"),
        counts,
        numeric_correlations,
    )
    pairs = [
        [pair_moments.get((min(i, j), max(i, j))) for j in range(len(numeric_cols))]
        for i in range(len(numeric_cols))
    ]
    numeric_stats = create_small_table(
        spark,
        [
            (
                name,
                i,
                None,
                [pair.n if pair else 0 for pair in pairs[i]],
                [pair and pair.r for pair in pairs[i]],
            )
            for i, name in enumerate(numeric_cols)
        ],
        "name string, place int, ones double, n array<long>, r array<double>",
    )
    cooccurrences = exploded_df.select(
        col("name").alias("col_a"), explode("ones").alias("col_b"), "n"
    )
    cooccurrences = cooccurrences.groupBy("col_a", "col_b").agg(
        F.sum("n").alias("both")
    )
    return _build_column_pairs(
        checkpoint_dataframe(numeric_stats.union(indicator_stats)),
        cooccurrences,
        totals.n or 0,
    )


def _build_column_pairs(
    column_stats: DataFrame, cooccurrences: DataFrame, n_rows: int
) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered column pair, partitioning the work by bands of matrix rows."""
    n_bands = get_fixed_partition_count(column_stats.sparkSession)
    matrix_rows = column_stats.select(
        struct("*").alias("a"), pmod(F.hash("name"), n_bands).alias("band")
    )
    bands = explode(sequence(lit(0), lit(n_bands - 1))).alias("band")
    pairs = matrix_rows.repartition(n_bands, "band").join(
        column_stats.select(struct("*").alias("b"), bands), "band"
    )
    pairs = pairs.withColumns({"col_a": col("a.name"), "col_b": col("b.name")})

    a, b = col("a"), col("b")
    scaled_stddevs = [sqrt(side["ones"] * (n_rows - side["ones"])) for side in (a, b)]
    scaled_covariance = coalesce("both", lit(0)) * float(n_rows) - a["ones"] * b["ones"]
    n = coalesce(get(a["n"], b["place"]), get(b["n"], a["place"]), lit(n_rows))
    r = coalesce(
        get(a["r"], b["place"]),
        get(b["r"], a["place"]),
        try_divide(scaled_covariance, scaled_stddevs[0] * scaled_stddevs[1]),
    )
    joined = pairs.join(cooccurrences, ["col_a", "col_b"], "left")
    return joined.select(
        "col_a", "col_b", n.alias("n"), F.round(finite_or_null(r), R_DIGITS).alias("r")
    )
