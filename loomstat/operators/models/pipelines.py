"""MLlib classification pipelines for raw tabular data. Fitted preprocessing can be saved together with the model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, to_json

from loomstat.functions.arrays import argmax
from loomstat.functions.columns import column, prevent_inlining
from loomstat.functions.hashing import DEFAULT_SEED
from loomstat.functions.numbers import finite_or_null
from loomstat.operators.features import (
    index_to_class,
    class_index,
    count_rows_by_class,
    fit_scalings,
)
from loomstat.operators.sampling import oversample, undersample
from loomstat.sources.settings import validate_choices
from loomstat.workspace import cached

MODEL_TYPES = {
    "logistic": LogisticRegression,
    "tree": DecisionTreeClassifier,
    "forest": RandomForestClassifier,
}
RESAMPLERS = {"undersample": undersample, "oversample": oversample}


@dataclass(frozen=True)
class ClassifierPipeline:
    """A preprocessing and classification pipeline for ``classes``, fitted only on the rows passed to ``fit``.

    Numeric features are standardised and mean-imputed. Categorical features are one-hot encoded, including null and
    unseen values. Optionally selects the top ``n_selected`` features by F-test and reduces them to ``n_components``
    with PCA. The class balancing strategy is 'weights', 'undersample', 'oversample' or 'none'.
    """

    id_column: str
    label: str
    classes: Sequence
    numbers: Sequence[str]
    categories: Sequence[str]
    model_type: str = "logistic"
    balance: str = "weights"
    n_selected: int | None = None
    n_components: int | None = None

    def __post_init__(self):
        validate_choices([self.model_type], MODEL_TYPES, "model type")
        validate_choices(
            [self.balance], ["weights", *RESAMPLERS, "none"], "way of balancing"
        )

    def fit(
        self, train_df: DataFrame, param_grid: Sequence[dict]
    ) -> list[PipelineModel]:
        """Fit one model per set of MLlib parameters. Models are constant if the data has fewer than two classes."""
        if self.balance in RESAMPLERS:
            train_df = RESAMPLERS[self.balance](train_df, self.id_column, self.label)
        input_cols = self._raw_inputs() | {
            "_label": class_index(self.label, self.classes)
        }
        with cached(
            train_df.select(*input_cols.values()).toDF(*input_cols)
        ) as input_df:
            counts = count_rows_by_class(input_df, "_label")
            if len(counts) < 2:
                probs_sql = ", ".join(
                    f"{int(index == min(counts, default=0))}D"
                    for index in range(len(self.classes))
                )
                constant_model = SQLTransformer(
                    statement=f"SELECT *, array({probs_sql}) AS _shares FROM __THIS__"
                )
                return [PipelineModel([constant_model])] * len(param_grid)
            weights = [
                sum(counts.values()) / len(counts) / counts.get(index, 1)
                for index in range(len(self.classes))
            ]
            sample_weight = (
                index_to_class("_label", weights)
                if self.balance == "weights"
                else lit(1.0)
            )
            preprocessor = self._preparation(input_df).fit(input_df)
            features_df = preprocessor.transform(input_df).select(
                "_label", "_features", sample_weight.alias("_weight")
            )
            return [
                PipelineModel(
                    [*preprocessor.stages, self._estimator(params).fit(features_df)]
                )
                for params in param_grid
            ]

    def predict(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the class ``probabilities`` and the ``predicted`` class. Ties resolve to the first class."""
        scored_df = model.transform(df.withColumns(self._raw_inputs()))
        probabilities = (
            col("_shares")
            if "_shares" in scored_df.columns
            else vector_to_array(col("_probability"))
        )
        result_df = scored_df.select(
            *map(column, df.columns),
            prevent_inlining(probabilities).alias("probabilities"),
        )
        return result_df.withColumn(
            "predicted", index_to_class(argmax("probabilities", 0), self.classes)
        )

    def _raw_inputs(self) -> dict[str, Column]:
        """Map internal names to feature columns. Categories are JSON-encoded to keep null and empty values distinct."""
        numeric_cols = {
            f"_number{index}": finite_or_null(name).cast("double")
            for index, name in enumerate(self.numbers)
        }
        return numeric_cols | {
            f"_level{index}": to_json(array(column(name)))
            for index, name in enumerate(self.categories)
        }

    def _preparation(self, df: DataFrame) -> Pipeline:
        scalings = fit_scalings(
            df, [name for name in df.columns if name.startswith("_number")]
        )
        scaling_exprs = [
            (
                f"coalesce(({name} - {scaling.centre!r}D) / {scaling.spread!r}D, 0D) AS {name}z"
                if scaling.spread
                else f"0D AS {name}z"
            )
            for name, scaling in scalings.items()
        ]
        stages = [
            SQLTransformer(
                statement=f"SELECT {', '.join(['*', *scaling_exprs])} FROM __THIS__"
            )
        ]
        category_cols = [name for name in df.columns if name.startswith("_level")]
        index_cols = [f"{name}code" for name in category_cols]
        one_hot_cols = [f"{name}flags" for name in category_cols]
        if category_cols:
            stages.append(
                StringIndexer(
                    inputCols=category_cols, outputCols=index_cols, handleInvalid="keep"
                )
            )
            stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
        vector_stages = [
            VectorAssembler(
                inputCols=[f"{name}z" for name in scalings] + one_hot_cols,
                outputCol="_assembled",
            )
        ]
        if self.n_selected:
            selector = UnivariateFeatureSelector(
                featuresCol="_assembled", outputCol="_selected", labelCol="_label"
            )
            selector.setFeatureType("continuous").setLabelType(
                "categorical"
            ).setSelectionThreshold(self.n_selected)
            vector_stages.append(selector)
        if self.n_components:
            vector_stages.append(
                PCA(k=self.n_components, inputCol=vector_stages[-1].getOutputCol())
            )
        vector_stages[-1].setOutputCol("_features")
        return Pipeline(stages=stages + vector_stages)

    def _estimator(self, params: dict):
        input_cols = {
            "labelCol": "_label",
            "featuresCol": "_features",
            "weightCol": "_weight",
        }
        output_cols = {
            "probabilityCol": "_probability",
            "rawPredictionCol": "_raw",
            "predictionCol": "_prediction",
        }
        seed_params = {} if self.model_type == "logistic" else {"seed": DEFAULT_SEED}
        return MODEL_TYPES[self.model_type](
            **input_cols, **output_cols, **seed_params | params
        )
