"""Model-agnostic cross-validation and hyperparameter tuning using a train-and-predict callback."""

import itertools
import random
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, element_at, lit, rank

from loomstat.functions.hashing import DEFAULT_SEED
from loomstat.parallel import run_concurrently

# Takes the training data, the validation data and the full parameter grid, so that trials can share computation.
# Returns the validation rows with their predictions, once per ``trial`` (numbered from 1).
Trainer = Callable[[DataFrame, DataFrame, Sequence[dict]], DataFrame]


def cross_validate(
    df: DataFrame,
    n_folds: int,
    train_and_predict: Callable[[DataFrame, DataFrame], DataFrame],
    metric: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and ``score`` (the ``metric`` aggregate) for each ``fold``, training on the other folds."""

    def predict_fold(fold: int) -> DataFrame:
        return train_and_predict(
            df.filter(col("fold") != fold), df.filter(col("fold") == fold)
        )

    fold_predictions = run_concurrently(
        df.sparkSession, [partial(predict_fold, fold) for fold in range(n_folds)]
    )
    predictions_df = reduce(DataFrame.unionByName, fold_predictions)
    return predictions_df.groupBy(*by, "fold").agg(
        count("*").alias("n_rows"), metric.alias("score")
    )


def build_param_grid(
    search_space: Mapping[str, Sequence],
    n_trials: int | None = None,
    seed: int = DEFAULT_SEED,
) -> list[dict]:
    """Return all parameter combinations, or a reproducible random sample of ``n_trials`` of them."""
    grid = [
        dict(zip(search_space, values))
        for values in itertools.product(*search_space.values())
    ]
    return (
        grid
        if n_trials is None or n_trials >= len(grid)
        else random.Random(seed).sample(grid, n_trials)
    )


def tune_model(
    df: DataFrame,
    n_folds: int,
    train_and_predict: Trainer,
    metric: Column,
    param_grid: Sequence[dict],
) -> DataFrame:
    """Cross-validate each parameter set and flag the first ``trial`` with the highest ``mean_score`` as ``is_best``."""
    trial_names = [
        ", ".join(f"{name}={value}" for name, value in params.items())
        for params in param_grid
    ]
    scores_df = cross_validate(
        df,
        n_folds,
        lambda *splits: train_and_predict(*splits, param_grid),
        metric,
        ["trial"],
    )
    trials_df = scores_df.select(
        "trial",
        element_at(lit(trial_names), col("trial")).alias("settings"),
        *scores_df.columns[1:],
    )
    # These windows are cheap: the input has only one row per trial and fold.
    mean_scores_df = trials_df.withColumn(
        "mean_score", avg("score").over(Window.partitionBy("trial"))
    )
    return mean_scores_df.withColumn(
        "is_best", rank().over(Window.orderBy(desc("mean_score"), "trial")) == 1
    )
