"""House value regression and area type classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from loomstat.operators.cleaning import drop_missing
from loomstat.operators.evaluation import mean_squared_error
from loomstat.operators.features import standardize
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.models.curves import fit_curves, fit_polynomials
from loomstat.operators.models.forests import DEFAULT_DEPTH, random_forest
from loomstat.operators.models.softmax import TEST_FOLD, search_softmax_grid
from loomstat.operators.models.tabular import TrainingTable
from loomstat.operators.profiling import missing_counts
from loomstat.operators.sampling import assign_folds, is_held_out, split_exact
from loomstat.plans.housing.blocks import AREA, ID, INCOME, SCHEMA, VALUE, read_blocks
from loomstat.sources.files import load_dataset
from loomstat.sources.sinks import save_reports, sink_parquet
from loomstat.workspace import materialize, new_folder

AREA_FEATURES = ("median_age", "households", INCOME)
C_GRID = (0.001, 0.01, 0.1, 1, 10, 100)
FOLDS = 5


def predict_house_values(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
    multiline: bool = True,
) -> DataFrame:
    """Train a random forest on 70% of the complete blocks and return house value predictions with the test MSE."""
    blocks = materialize(
        load_dataset(spark, csv_path, "csv", SCHEMA, multiline=multiline)
    )
    save_reports(output_dir, missing_values=missing_counts(blocks))
    split_blocks = materialize(split_exact(drop_missing(blocks), ID, 0.7))
    feature_columns = [name for name in blocks.columns if name not in (ID, VALUE)]
    training_table = TrainingTable.prepare(
        split_blocks.filter("is_train"), VALUE, feature_columns, classify=False
    )
    forest = random_forest(training_table, max_depth=max_depth)
    predictions = forest.predict(split_blocks, "predicted").select(
        ID, col(VALUE).alias("actual"), "is_train", "predicted"
    )
    test_actual = when(~col("is_train"), col("actual"))
    return with_group_aggregates(
        materialize(predictions), test_mse=mean_squared_error(test_actual, "predicted")
    )


def polynomial_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear and quadratic regressions of house value on income per area type to detect nonlinearity."""
    return fit_polynomials(read_blocks(spark, data_dir), INCOME, VALUE, [AREA])


def gradient_descent_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient descent convergence for linear, quadratic and tanh models of house value on income."""
    return fit_curves(read_blocks(spark, data_dir), INCOME, VALUE)


def softmax_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune an area type classifier's regularization by cross-validation and evaluate the best setting on the test set.

    The prepared features, labels and folds are saved for reuse by other models.
    """
    blocks = standardize(
        drop_missing(read_blocks(spark, data_dir), [AREA, *AREA_FEATURES]),
        AREA_FEATURES,
    )
    examples = blocks.select(ID, AREA, array(*AREA_FEATURES).alias("features"))
    test = examples.filter(is_held_out(ID)).withColumn("fold", lit(TEST_FOLD))
    with_folds = assign_folds(
        examples.filter(~is_held_out(ID)), [ID], AREA, FOLDS
    ).union(test)
    prepared = sink_parquet(
        with_folds, f"{output_dir or new_folder(spark, 'area-classifier')}/examples"
    )
    return search_softmax_grid(prepared, AREA, len(AREA_FEATURES), C_GRID, FOLDS)
