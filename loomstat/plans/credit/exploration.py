"""Exploratory analysis of good and bad credit risks, and training data preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from loomstat.operators import cleaning, features
from loomstat.operators.distributions import group_summary, histogram, kernel_density
from loomstat.operators.models.regression import estimate_treatment_effect
from loomstat.operators.sampling import oversample, split_random, undersample
from loomstat.operators.selection import rank_features
from loomstat.operators.significance import chi_square_test
from loomstat.plans.credit.applicants import (
    CATEGORIES,
    ID,
    LABEL,
    NUMBERS,
    read_applicants,
)
from loomstat.sources.files import read_table

BIN_WIDTHS = {"amount": 500, "duration": 5, "age": 5}


def credit_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of age, amount and duration by outcome, for 'all' applicants and home 'owners'."""
    cohorts = when(col("own_res") == 1, lit(["all", "owners"])).otherwise(lit(["all"]))
    cohort_df = read_applicants(spark, data_dir).withColumn("cohort", explode(cohorts))
    summary_df = group_summary(
        cohort_df, ["age", "amount", "duration"], ["cohort", LABEL]
    )
    int_casts = {
        name: col(name).cast("int")
        for name in ("min_value", "max_value", "whisker_low", "whisker_high")
    }
    return summary_df.withColumns(int_casts).select(
        *("cohort", LABEL, "variable", "n", "min_value", "max_value", "mean"),
        *("q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"),
    )


def credit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed-width histograms of amount, duration and age by outcome."""
    return histogram(read_applicants(spark, data_dir), BIN_WIDTHS, [LABEL])


def credit_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of age and duration by outcome, on shared grids so they can be overlaid."""
    return kernel_density(
        read_applicants(spark, data_dir), ["age", "duration"], [LABEL]
    )


def crosstab_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the outcome against age and home ownership, and run a chi-square independence test on each."""
    return chi_square_test(read_applicants(spark, data_dir), ["age", "own_res"], LABEL)


def treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of home ownership on loan amount, controlling for age and loan duration."""
    applicants_df = read_table(spark, data_dir, "credit_applicants")
    return estimate_treatment_effect(
        applicants_df, "own_res", "amount", ["age", "duration"]
    )


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applicant features against the outcome by mutual information and by ANOVA."""
    return rank_features(read_applicants(spark, data_dir), LABEL, NUMBERS, CATEGORIES)


def credit_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per applicant: a large-loan flag, interaction terms, amount z-score and encoded categoricals."""
    applicants_df = read_table(spark, data_dir, "credit_applicants")
    amount_scaling = features.fit_scalings(applicants_df, ["amount"], "sample")[
        "amount"
    ]
    features_df = (
        applicants_df.transform(features.one_hot, "employment", "employment_flags")
        .transform(features.flag_above_quantile, "amount", 0.75, "high_credit")
        .transform(features.interaction_features, ["age", "amount"])
        .transform(features.label_encode, "purpose", "purpose_code")
    )
    return features_df.select(
        *(ID, "high_credit", "age_amount"),
        col("amount_amount").alias("amount_squared"),
        amount_scaling.apply("amount", if_constant=None).alias("amount_z"),
        col("purpose_code").cast("int"),
        "employment_flags",
    )


def duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications duplicated under different IDs, with the number of occurrences in ``copies``."""
    return cleaning.dedupe_rows(
        read_table(spark, data_dir, "credit_applicants"), ID
    ).filter("copies > 1")


def numeric_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of imputed, standardised numeric features with a random 80/20 train/test split.

    Training rows with an outlier amount are dropped. Features are z-scored and mean-imputed using statistics from the
    remaining training rows. Test rows never contribute to these statistics and are never dropped.
    """
    numeric_df = split_random(
        cleaning.select_by_type(read_applicants(spark, data_dir), "number"), ID
    )
    feature_cols = [
        name for name in numeric_df.columns if name not in (ID, LABEL, "is_train")
    ]
    train_df = cleaning.treat_outliers(
        cleaning.nullify_non_finite(numeric_df.filter("is_train")), ["amount"], "drop"
    )
    scalings = features.fit_scalings(
        cleaning.impute_missing(train_df, feature_cols, "mean"), feature_cols
    )
    return features.apply_scalings(
        train_df.union(numeric_df.filter("NOT is_train")), scalings
    ).fillna(0, feature_cols)


def class_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant IDs of two class-balanced training sets: undersampled ('under') and oversampled ('over')."""
    applicants_df = read_applicants(spark, data_dir).select(LABEL, ID)
    undersampled_df = undersample(applicants_df, ID, LABEL).select(
        lit("under").alias("strategy"), "*", lit(1).alias("copy_no")
    )
    return undersampled_df.union(
        oversample(applicants_df, ID, LABEL).select(
            lit("over"), LABEL, ID, col("copy_no").cast("int")
        )
    )
