"""Hyperparameter grid search jobs and reports on previously logged searches."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    some,
)

from pricewright.boosting import search
from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.settings import SETTING_NAMES, Settings
from pricewright.operators import evaluation
from pricewright.operators.columns import assemble_features
from pricewright.operators.splitting import DEFAULT_SEED, TRAIN, assign_train_folds
from pricewright.plans.offers import KEY, PRICE
from pricewright.plans.splits import N_FOLDS
from pricewright.plans.training import (
    empty_if_untrainable,
    fit_price_model,
    store_model_csv,
)
from pricewright.plans.training_table import read_training_table
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.stages import folder_fingerprint, run_stage
from pricewright.sources.tables import read_table, write_table

# Candidate values for each hyperparameter in a full grid search. None means the default.
FULL_GRID = {
    "min_child_weight": [7, 10, 12, 15, None],
    "gamma": [0.01, 0.05, 0.1, 0.25, 0.5, None],
    "subsample": [0.8, 1.0, None],
    "colsample_bytree": [0.8, 1.0, None],
    "max_depth": [5, 7, 10, 13, None],
    "learning_rate": [0.01, 0.05, 0.1, 0.2, None],
    "n_estimators": [40, 100],
}
QUICK_GRID = {
    "max_depth": [5, 7],
    "learning_rate": [0.01, 0.2],
    "n_estimators": [40],
    "min_child_weight": [10],
    "gamma": [0.5],
}
SAMPLING_GRID = {
    **QUICK_GRID,
    "max_depth": [7],
    "learning_rate": [0.2],
    "subsample": [0.8, 1.0],
    "colsample_bytree": [0.8, 1.0],
}
_SCORE_COLUMNS = [
    *(f"score_{fold}" for fold in range(N_FOLDS)),
    "mean_score",
    "std_score",
]
_RANKED_SCORES_SCHEMA = ", ".join(
    [*(f"{name} double" for name in _SCORE_COLUMNS), "rank int"]
)
# Round scores so that candidates producing identical trees tie regardless of summation order.
_MEAN_SCORE_DIGITS = 13


def run_grid_search_job(
    spark: SparkSession,
    table_csv: str,
    output_dir: str,
    grid: search.Grid,
    seed: int = DEFAULT_SEED,
    fits_per_batch: int = search.FITS_PER_BATCH,
    max_bins: int = DEFAULT_MAX_BINS,
    label: str = PRICE,
    key: str | None = None,
) -> DataFrame:
    """Cross-validate a grid on log price using a numeric CSV's training split and return the ``results``.

    The job also writes the ``best_settings`` and a ``model`` refitted with them on the full training
    split. The seed controls fold assignment and row and feature subsampling. Scores are checkpointed
    per batch under ``scores``, so a rerun skips completed batches.
    """
    table = read_training_table(spark, table_csv, output_dir, label, key)
    folds = assign_train_folds(table.rows, [KEY], N_FOLDS, seed=seed)
    train_df = assemble_features(folds, table.inputs, label=PRICE, fold_no="fold_no")
    train_df = train_df.withColumn("label", log("label"))

    def score_batch(batch: dict[int, Settings], folder: str) -> None:
        write_table(
            search.cross_validate(
                train_df, len(table.inputs), batch, N_FOLDS, seed, max_bins
            ),
            folder,
        )

    stage_inputs = (folder_fingerprint(spark, table_csv), label, key, seed, max_bins)
    score_folders = [
        run_stage(
            spark,
            f"{output_dir}/scores/{batch_no:05d}",
            (*stage_inputs, batch),
            partial(score_batch, batch),
        )
        for batch_no, batch in enumerate(
            search.plan_batches(grid, N_FOLDS, fits_per_batch)
        )
    ]
    fold_scores = spark.read.parquet(*score_folders)
    scores = evaluation.summarise_folds(fold_scores, "candidate", N_FOLDS)
    scores = scores.withColumn("mean_score", F.round("mean_score", _MEAN_SCORE_DIGITS))
    sampling_stats = fold_scores.groupBy("candidate").agg(
        avg("row_share").alias("row_share"), F.max("max_features").alias("max_features")
    )
    candidates = search.build_candidate_table(spark, grid).join(
        scores.join(sampling_stats, "candidate"), "candidate", "left"
    )
    results = write_table(
        evaluation.rank_candidates(candidates), f"{output_dir}/results"
    )

    best_candidate = results.orderBy(asc_nulls_last("rank"), "candidate").limit(1)
    best_settings = (
        write_table(best_candidate, f"{output_dir}/best_settings")
        .select(*SETTING_NAMES)
        .first()
    )
    all_folds = folds.withColumn("split_name", lit(TRAIN))
    model = fit_price_model(
        all_folds, Settings(*best_settings), table.inputs, True, seed, max_bins
    )
    table.save_model(model, f"{output_dir}/model")
    return results


@empty_if_untrainable(
    f"candidate int, max_depth int, learning_rate double, {_RANKED_SCORES_SCHEMA}"
)
def grid_search_job(
    spark: SparkSession,
    data_dir: str,
    grid: search.Grid = QUICK_GRID,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Run a grid search on the catalogue and return each candidate's cross-validation scores."""
    model_csv = store_model_csv(spark, data_dir)
    output_dir = scratch_folder(spark, "search")
    results = run_grid_search_job(spark, model_csv, output_dir, grid, max_bins=max_bins)
    return results.select(
        "candidate", "max_depth", "learning_rate", *_SCORE_COLUMNS, "rank"
    )


@empty_if_untrainable(
    f"subsample double, colsample_bytree double, {_RANKED_SCORES_SCHEMA}, row_share double, max_features int"
)
def sampled_grid_search(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Compare cross-validation scores with and without 80% row or feature subsampling per tree."""
    model_csv = store_model_csv(spark, data_dir)
    output_dir = scratch_folder(spark, "search")
    results = run_grid_search_job(
        spark, model_csv, output_dir, SAMPLING_GRID, seed, max_bins=max_bins
    )
    return results.select(
        "subsample",
        "colsample_bytree",
        *_SCORE_COLUMNS,
        "rank",
        "row_share",
        "max_features",
    )


def grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full grid's distinct candidates, flagging those completed in previous searches."""
    run_status = (
        _summarise_search_runs(spark, data_dir)
        .groupBy(*SETTING_NAMES)
        .agg(count("*").alias("n_runs"), some(col("n_folds") == N_FOLDS).alias("done"))
    )
    candidates = search.build_candidate_table(spark, FULL_GRID).drop("candidate")
    return candidates.join(run_status, SETTING_NAMES, "left").fillna(
        {"n_runs": 0, "done": False}
    )


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the candidates of each previous search using their out-of-fold predictions."""
    ranked = evaluation.rank_candidates(
        _summarise_search_runs(spark, data_dir), ["search_id"]
    )
    return ranked.select(
        "search_id", "run_id", "n_folds", "mean_score", "std_score", "rank"
    )


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from each previous search, breaking ties by lowest ``run_id``."""
    ranked = evaluation.rank_candidates(
        _summarise_search_runs(spark, data_dir), ["search_id"]
    )
    search_window = Window.partitionBy("search_id")
    top_ranked = ranked.filter(col("rank") == 1).withColumns(
        {
            "n_tied": count("*").over(search_window).cast("int"),
            "first_run": F.min("run_id").over(search_window),
        }
    )
    best_runs = top_ranked.filter(col("run_id") == col("first_run"))
    return best_runs.select(
        "search_id", "run_id", "mean_score", "n_tied", *SETTING_NAMES
    )


def _summarise_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search runs with aggregated fold scores, filling null hyperparameters with their defaults."""
    predictions = read_table(spark, data_dir, "fold_estimates")
    fold_errors = evaluation.evaluate(predictions, ["run_id", "fold_no"], ["mse"])
    scores = evaluation.summarise_folds(
        fold_errors.withColumn("score", -col("mse")), "run_id", N_FOLDS
    )
    defaults = {
        name: coalesce(name, lit(value)) for name, value in asdict(Settings()).items()
    }
    runs = read_table(spark, data_dir, "model_runs").filter(isnotnull("search_id"))
    return (
        runs.withColumns(defaults).join(scores, "run_id", "left").fillna({"n_folds": 0})
    )
