"""Version-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, row_number, struct


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions sort last.

    Spark also applies the limit of one row per key before the shuffle, so each task shuffles
    only one row for a hot key.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(desc_nulls_last, version_cols))
    ranked = df.withColumn("_age", row_number().over(window))
    return ranked.filter(col("_age") == 1).drop("_age")


def upsert_changes(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``changes`` into a target table with unique keys, keeping the highest version.

    Changes must have a non-null key and version; any change replaces an unversioned target row.
    Each side is anti-joined against only the other's keys and versions, so a large target is not
    shuffled as long as the keys and versions of the changes are small enough for Spark to broadcast.
    """

    def select_versions(df: DataFrame) -> DataFrame:
        aliased_keys = [col(name).alias(f"_other_{name}") for name in key_cols]
        return df.select(*aliased_keys, version.alias("_other_version"))

    def build_condition(predicate: Column) -> list[Column]:
        return [*(col(name) == col(f"_other_{name}") for name in key_cols), predicate]

    version = struct(*version_cols)
    other_version = col("_other_version")
    latest_changes = get_latest_per_key(changes, key_cols, version_cols)
    versioned = target.filter(isnotnull(version_cols[0]))
    unchanged = target.join(
        select_versions(latest_changes),
        build_condition(other_version > version),
        "left_anti",
    )
    upserts = latest_changes.join(
        select_versions(versioned),
        build_condition(other_version >= version),
        "left_anti",
    )
    return unchanged.unionByName(upserts)
