"""Tail probabilities and critical values as Spark SQL expressions.

Arguments and results are SQL strings, so degrees of freedom can vary by row. Special functions
come from Commons Math, which ships with Spark, so no Python worker is needed.
"""

from __future__ import annotations

from statistics import NormalDist

MIN_P_VALUE = 1e-15
# Above these degrees of freedom, series in 1/dof are more accurate than the incomplete beta.
_LARGE_TAIL_DOF = 10_000_000
_LARGE_QUANTILE_DOF = 2_000
_NEWTON_STEPS = 6


def _special_function_sql(method: str, *args: str) -> str:
    class_name, method_name = method.split(".")
    args_sql = ", ".join(f"double({arg})" for arg in args)
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method_name}', {args_sql}))"


def normal_two_sided_p_value(z: str) -> str:
    """Return SQL for the two-sided p-value under the standard normal distribution."""
    return _special_function_sql("Erf.erfc", f"abs({z}) / sqrt(2)")


def chi2_sf(x: str, dof: str) -> str:
    """Return SQL for the chi-squared survival function (upper tail probability)."""
    return _special_function_sql(
        "Gamma.regularizedGammaQ", f"({dof}) / 2", f"({x}) / 2"
    )


def _f_sf_via_beta(f: str, dof1: str, dof2: str) -> str:
    x = f"({dof2}) / (({dof2}) + ({dof1}) * ({f}))"
    return _special_function_sql(
        "Beta.regularizedBeta", x, f"({dof2}) / 2", f"({dof1}) / 2"
    )


def f_sf(f: str, dof1: str, dof2: str) -> str:
    """Return SQL for the F survival function (upper tail probability).

    Uses Bartlett's chi-squared approximation when ``dof2`` is very large.
    """
    bartlett = f"(({dof2}) + ({dof1}) / 2 - 1) * log1p(({dof1}) * ({f}) / ({dof2}))"
    return (
        f"CASE WHEN ({dof2}) / {_LARGE_TAIL_DOF} > ({dof1}) THEN {chi2_sf(bartlett, dof1)} "
        f"WHEN ({dof2}) > 0 AND ({dof1}) > 0 THEN {_f_sf_via_beta(f, dof1, dof2)} END"
    )


def t_two_sided_p_value(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value under Student's t distribution."""
    return f_sf(f"pow({t}, 2)", "1", dof)


def normal_critical_value(confidence: float) -> float:
    """Return the two-sided standard normal critical value for a confidence level."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def t_critical_value(dof: str, confidence: float) -> str:
    """Return SQL for the two-sided t critical value, or NULL unless ``dof`` is positive.

    The Cornish-Fisher expansion (Abramowitz and Stegun, 26.7.5) is accurate to rounding error for
    large samples. For small samples it is refined by Newton's method on the log tail probability.
    """
    z = normal_critical_value(confidence)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    initial_guess = " + ".join(
        f"{coef!r}D / pow({dof}, {power})" for power, coef in enumerate(coefficients)
    )
    p_value = _f_sf_via_beta("_t * _t", "1", dof)
    log_beta = _special_function_sql("Beta.logBeta", f"({dof}) / 2", "0.5")
    density = (
        f"exp(-(({dof}) + 1) / 2 * log1p(_t * _t / ({dof})) - {log_beta}) / sqrt({dof})"
    )
    newton_step = (
        f"_t * pow({p_value} / {1 - confidence!r}D, {p_value} / (2 * _t * {density}))"
    )
    refined = f"aggregate(sequence(1, {_NEWTON_STEPS}), {initial_guess}, (_t, _i) -> {newton_step})"
    return (
        f"CASE WHEN ({dof}) > {_LARGE_QUANTILE_DOF} THEN {initial_guess} "
        f"WHEN ({dof}) > 0 THEN {refined} END"
    )
