"""Model that predicts an item's engagement score (0 to 1) from its popularity, description and tags."""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, when

from loomstat.errors import InputError
from loomstat.functions.hashing import DEFAULT_SEED
from loomstat.operators.batches import Passes, passes_over, sigmoid
from loomstat.operators.features import Scaling
from loomstat.operators.joins import join_lookup
from loomstat.operators.models.optimize import Descent, descend_together
from loomstat.operators.models.sparse import SparseBatch, sparse_logits, sparse_rows
from loomstat.operators.recommend.catalog import ItemFeaturizer, engagement_scores
from loomstat.operators.sampling import is_in_first_fraction, with_random_position
from loomstat.sizing import create_literal_df
from loomstat.sources.storage import read_lines, write_text
from loomstat.sources.versions import VersionedStore

# Log10 search ranges for the L2 penalties on counter weights and term weights.
PENALTY_EXPONENTS = {"counter_penalty": (-3.0, 1.0), "term_penalty": (-2.0, 2.0)}

_TOLERANCE = 0.005
_PASSES_PER_CHECKPOINT = 5


class NoTrainingDataError(InputError):
    """Raised when no item has enough interactions for training."""


@dataclass(frozen=True)
class EngagementModel:
    """Logistic regression model. ``weights`` holds one weight per feature, followed by the bias."""

    featurizer: ItemFeaturizer
    weights: list[float]
    settings: dict[str, float]
    validation_loss: float

    def score(self, texts: DataFrame) -> DataFrame:
        """Predict a ``score`` for each ``content_id`` in the item texts."""
        logit = sparse_logits(np.array([self.weights]))[0]
        return _build_feature_rows(texts, self.featurizer).select(
            "content_id", (1 / (1 + exp(-logit))).alias("score")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EngagementModel | None":
        """Load the latest complete model version under ``path``, or return None if there is none."""
        store = VersionedStore(spark, path)
        if not store.complete():
            return None
        model_data = json.loads(
            "".join(read_lines(spark, f"{store.latest()}/model.json"))
        )
        featurizer_data = model_data.pop("featurizer")
        scalings = {
            name: Scaling(**scaling)
            for name, scaling in featurizer_data["scalings"].items()
        }
        return cls(ItemFeaturizer(scalings, featurizer_data["idf"]), **model_data)


def build_training_targets(
    interactions: DataFrame,
    items: DataFrame,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``target`` and ``role`` ('train' or 'validation') for each item with enough interactions."""
    split = when(is_in_first_fraction(validation_fraction), "validation").otherwise(
        "train"
    )
    randomized = with_random_position(
        engagement_scores(interactions, items), "content_id", seed=seed
    )
    return randomized.select(
        "content_id", col("interaction_score").alias("target"), split.alias("role")
    )


def train_engagement_model(
    texts: DataFrame,
    targets: DataFrame,
    stop_words: DataFrame,
    path: str,
    n_trials: int = 20,
    max_passes: int = 500,
    seed: int = DEFAULT_SEED,
) -> EngagementModel:
    """Run ``n_trials`` random search trials and save the model with the lowest validation cross-entropy.

    All trials share each pass over the data, and an error is raised if any has not converged after ``max_passes``.
    The new version under ``path`` contains the model, weight checkpoints, and each trial's hyperparameters, pass
    count and loss. The returned model is reloaded from that version.
    """
    spark = texts.sparkSession
    featurizer = ItemFeaturizer.fit(texts, stop_words)
    rng = np.random.default_rng(seed)
    trials = [
        {name: 10 ** rng.uniform(*bounds) for name, bounds in PENALTY_EXPONENTS.items()}
        for _ in range(n_trials)
    ]
    group_sizes = [len(featurizer.scalings), len(featurizer.idf), 1]
    penalties = np.array(
        [
            np.repeat([trial["counter_penalty"], trial["term_penalty"], 0], group_sizes)
            for trial in trials
        ]
    )
    store = VersionedStore(spark, path)
    version_dir = store.new_folder()
    with passes_over(
        _build_feature_rows(texts, featurizer).join(targets, "content_id")
    ) as passes:
        optimizers = _fit(passes, penalties, max_passes, f"{version_dir}/checkpoints")
        weights = np.stack([optimizer.best for optimizer in optimizers])
        losses = _compute_validation_losses(passes, weights)
    best_idx = int(np.argmin(losses))
    model = EngagementModel(
        featurizer, weights[best_idx].tolist(), trials[best_idx], losses[best_idx]
    )
    results = [
        {
            "trial": trial_number,
            **trial,
            "passes_to_converge": optimizer.n_passes,
            "validation_loss": loss,
        }
        for trial_number, (trial, optimizer, loss) in enumerate(
            zip(trials, optimizers, losses), start=1
        )
    ]
    write_text(spark, f"{version_dir}/trials.json", "\n".join(map(json.dumps, results)))
    write_text(spark, f"{version_dir}/model.json", json.dumps(asdict(model)))
    store.publish(version_dir)
    return EngagementModel.load(spark, path)


def _build_feature_rows(texts: DataFrame, featurizer: ItemFeaturizer) -> DataFrame:
    feature_indices = create_literal_df(
        texts.sparkSession, enumerate(featurizer.names), "index int, feature string"
    )
    return sparse_rows(
        join_lookup(featurizer.transform(texts), feature_indices, ["feature"]),
        ["content_id"],
    )


def _fit(
    passes: Passes, penalties: np.ndarray, max_passes: int, checkpoint_dir: str
) -> list[Descent]:
    mean_target = (
        passes.rows.filter(col("role") == "train").agg(avg("target")).first()[0]
    )
    if mean_target is None:
        raise NoTrainingDataError(
            "no training data: no active item has enough interactions"
        )

    def objective(params: np.ndarray) -> list[np.ndarray]:
        _, loss, gradient, hessian_diag = passes.sum_batches(
            lambda batch: _cross_entropy_terms(batch, "train", params)
        )
        return [
            loss + 0.5 * (penalties * params**2).sum(axis=1),
            gradient + penalties * params,
            hessian_diag + penalties + 1e-9,
        ]

    weights = np.zeros_like(penalties)
    weights[:, -1] = np.log(mean_target / max(1 - mean_target, 1e-6))
    for pass_idx, optimizers in enumerate(
        descend_together(objective, weights, _TOLERANCE, max_passes)
    ):
        if pass_idx % _PASSES_PER_CHECKPOINT == 0:
            path = f"{checkpoint_dir}/pass-{pass_idx + 1:03d}.json"
            write_text(
                passes.rows.sparkSession,
                path,
                json.dumps([optimizer.best.tolist() for optimizer in optimizers]),
            )
    return optimizers


def _compute_validation_losses(passes: Passes, weights: np.ndarray) -> list[float]:
    """Return each trial's mean validation cross-entropy, or its training loss if the validation set is empty."""

    def compute_split_losses(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            term
            for split in ("validation", "train")
            for term in _cross_entropy_terms(batch, split, weights)[:2]
        ]

    n_validation, validation_loss, n_train, train_loss = passes.sum_batches(
        compute_split_losses
    )
    return (
        validation_loss / n_validation if n_validation else train_loss / n_train
    ).tolist()


def _cross_entropy_terms(
    batch: pa.RecordBatch, split: str, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the row count and each trial's loss, gradient and Hessian diagonal for the rows in ``split``."""
    batch = batch.filter(pc.equal(batch["role"], split))
    features = SparseBatch(batch["entries"])
    targets = batch["target"].to_numpy()[:, None]
    logits = features.logits(weights)
    losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=0)
    return [
        np.array(batch.num_rows),
        losses,
        *features.derivatives(sigmoid(logits), targets, weights.shape[1] - 1),
    ]
