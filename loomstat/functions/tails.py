"""Tail probabilities of test statistics, computed in the JVM with the Commons Math library bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, reflect, sequence, transform, when

from loomstat.functions.arrays import array_sum
from loomstat.functions.numbers import zero_below

# Smaller p-values are reported as 0: they are significant regardless, and their digits are not reproducible.
P_VALUE_FLOOR = 1e-9

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"
# Below this cutoff the Kolmogorov tail equals 1 to double precision; above it the series converges quickly.
_KOLMOGOROV_LOWER_CUTOFF = 0.15
_KOLMOGOROV_TERMS = 40


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method_name), *double_args
    )
    return when(sum(double_args).isNotNull(), result.cast("double"))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the upper-tail chi-square p-value; 1 for zero degrees of freedom."""
    p_value = zero_below(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
        P_VALUE_FLOOR,
    )
    return when(dof == 0, 1.0).otherwise(p_value)


def student_t_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the two-sided p-value under Student's t distribution; null unless ``dof`` is positive."""
    x = dof / (dof + statistic * statistic)
    return when(
        dof > 0,
        zero_below(
            _call_special_function("Beta", "regularizedBeta", x, dof / 2, lit(0.5)),
            P_VALUE_FLOOR,
        ),
    )


def normal_two_sided(statistic: Column) -> Column:
    """Compute the two-sided p-value under the standard normal distribution."""
    return chi_square_p_value(statistic * statistic, lit(1))


def kolmogorov_tail(statistic: Column) -> Column:
    """Compute the upper-tail probability of the limiting Kolmogorov distribution."""
    indices = sequence(lit(1), lit(_KOLMOGOROV_TERMS))
    series = array_sum(
        transform(
            indices,
            lambda k: 2 * F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * statistic, 2)),
        )
    )
    return when(statistic < _KOLMOGOROV_LOWER_CUTOFF, 1.0).when(
        statistic.isNotNull(), least(zero_below(series, P_VALUE_FLOOR), lit(1.0))
    )
