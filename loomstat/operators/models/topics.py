"""Topic modelling with MLlib's latent Dirichlet allocation (LDA)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lit, size, unwrap_udt, when

from loomstat.functions.columns import column, prevent_inlining
from loomstat.functions.hashing import DEFAULT_SEED
from loomstat.operators.batches import Passes, row_slices, to_matrix
from loomstat.parallel import spread
from loomstat.sizing import require_model_fits, create_literal_df
from loomstat.workspace import cached, materialize

_TOP_TERMS_SCHEMA = "topic int, rank int, term string, weight double"


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and its training ``documents``. ``model`` is None if the vocabulary is empty."""

    documents: DataFrame
    terms: Sequence[str]
    model: PipelineModel | None

    def leading_terms(self, n_words: int = 10) -> DataFrame:
        """Return the top terms: one row per ``topic`` and ``rank``, with the ``term``'s probability as ``weight``."""
        topic_rows = (
            self.model.stages[-1].describeTopics(n_words).collect()
            if self.model
            else []
        )
        rows = [
            (topic, rank, self.terms[index], weight)
            for topic, term_indices, weights in topic_rows
            for rank, (index, weight) in enumerate(zip(term_indices, weights), start=1)
        ]
        return create_literal_df(self.documents.sparkSession, rows, _TOP_TERMS_SCHEMA)

    def log_perplexity(self) -> float | None:
        """Estimate the negative log-likelihood per token using the variational bound (Hoffman et al., 2010).

        The cost per document scales with its own terms, whereas MLlib's implementation scans the whole vocabulary.
        """
        if self.model is None:
            return None
        lda = self.model.stages[-1]
        topics = lda.topicsMatrix().toArray().T
        doc_prior = lda.estimatedDocConcentration().toArray()
        log_topics = _dirichlet_log_expectation(topics).T.copy()
        scored_df = self.model.transform(self.documents).select(
            unwrap_udt("features").alias("sparse"),
            vector_to_array(col("topicDistribution")).alias("shares"),
        )
        passes = Passes.over(
            scored_df.select("sparse.indices", "sparse.values", "shares")
        )
        elbo, n_tokens = passes.sum_batches(
            lambda batch: _compute_document_elbo(batch, log_topics, doc_prior)
        )
        term_prior = np.full(len(self.terms), 1 / len(topics))
        return float((_dirichlet_kl_divergence(topics, term_prior) - elbo) / n_tokens)

    def shares(self) -> DataFrame:
        """Return each document's keys and topic distribution (``topic_shares``), null if it has no vocabulary terms."""
        keys = map(column, self.documents.drop("terms").columns)
        if self.model is None:
            return self.documents.select(
                *keys, lit(None).cast("array<double>").alias("topic_shares")
            )
        topic_distribution = prevent_inlining(
            vector_to_array(col("topicDistribution"))
        ).alias("topic_shares")
        scored_df = self.model.transform(self.documents).select(
            *keys, topic_distribution
        )
        return scored_df.withColumn(
            "topic_shares", when(array_max("topic_shares") > 0, col("topic_shares"))
        )


def _compute_document_elbo(
    batch: pa.RecordBatch, log_topics: np.ndarray, prior: np.ndarray
) -> list[np.ndarray]:
    """Return the total evidence lower bound (ELBO) and token count for a batch of documents."""
    doc_indices = pc.list_parent_indices(batch["indices"]).to_numpy()
    term_indices, counts = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    doc_lengths = np.bincount(doc_indices, counts, batch.num_rows)[:, None]
    # Recover each document's Dirichlet parameters from its topic distribution: they sum to sum(prior) + token count.
    gamma = np.where(
        doc_lengths > 0, to_matrix(batch["shares"]) * (doc_lengths + prior.sum()), prior
    )
    log_theta = _dirichlet_log_expectation(gamma)
    log_likelihood = sum(
        counts[chunk]
        @ np.logaddexp.reduce(
            log_theta[doc_indices[chunk]] + log_topics[term_indices[chunk]], axis=1
        )
        for chunk in row_slices(len(doc_indices), len(prior))
    )
    return [log_likelihood - _dirichlet_kl_divergence(gamma, prior), doc_lengths.sum()]


def _dirichlet_kl_divergence(alpha: np.ndarray, prior: np.ndarray) -> float:
    """Return the total Kullback-Leibler divergence from ``prior`` of the Dirichlet distributions, one per row."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_beta(parameters: np.ndarray) -> np.ndarray:
        return log_gamma(parameters).sum(axis=-1) - log_gamma(parameters.sum(axis=-1))

    return ((alpha - prior) * _dirichlet_log_expectation(alpha)).sum() + (
        log_beta(prior) - log_beta(alpha)
    ).sum()


def _dirichlet_log_expectation(alpha: np.ndarray) -> np.ndarray:
    return _digamma(alpha) - _digamma(alpha.sum(axis=1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at x + 10 (accurate to 1e-10) and the recurrence relation."""
    shifted = x + 10
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - (1 / 12 - (1 / 120 - 1 / (252 * shifted**2)) / shifted**2) / shifted**2
    )
    return series - sum(1 / (x + offset) for offset in range(10))


def fit_topic_model(
    df: DataFrame,
    keys: Sequence[str],
    terms: Column,
    vocabulary: DataFrame,
    k: int = 5,
    use_idf: bool = False,
    iterations: int = 20,
    seed: int = DEFAULT_SEED,
) -> TopicModel:
    """Fit an LDA model with ``k`` topics to the non-empty documents, using the full ``vocabulary`` from ``fit_terms``.

    Each variational Bayes iteration uses a batch the size of the corpus. With ``use_idf``, trains on L2-normalised
    TF-IDF vectors instead of term counts. Raises an error if the model is too large for one machine.
    """
    terms_df = spread(df).select(
        *map(column, keys), prevent_inlining(terms).alias("terms")
    )
    documents = materialize(terms_df.filter(size("terms") > 0))
    require_model_fits(df.sparkSession, k * vocabulary.count(), "topic model")
    local_vocab = vocabulary.select("term", "idf").toArrow().sort_by("term").to_pydict()
    if not local_vocab["term"]:
        return TopicModel(documents, [], None)
    stages = [
        CountVectorizerModel.from_vocabulary(
            local_vocab["term"], "terms", "counts" if use_idf else "features"
        )
    ]
    if use_idf:
        stages.append(
            ElementwiseProduct(
                scalingVec=local_vocab["idf"], inputCol="counts", outputCol="weights"
            )
        )
        stages.append(Normalizer(inputCol="weights", outputCol="features"))
    with cached(
        PipelineModel(stages).transform(documents).select("features")
    ) as features_df:
        model = LDA(
            k=k, maxIter=iterations, subsamplingRate=1.0, learningOffset=1.0, seed=seed
        ).fit(features_df)
    return TopicModel(documents, local_vocab["term"], PipelineModel([*stages, model]))
