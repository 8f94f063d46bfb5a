"""Normal, Student's t and F distributions, which Spark SQL lacks.

The normal quantile is evaluated per row, so it is a column expression. The other functions are called
only a few times per fitted model and operate on Python floats.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from titlemill.functions.binning import sql_double

# Numerator and denominator coefficients, constant term first, of the three rational approximations in
# M. J. Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        0.0012426609473880784,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)

# At or above this value, Stirling's formula with one correction term is accurate to double precision.
_STIRLING_THRESHOLD = 5_000


def normal_quantile(name: str) -> Column:
    """Return the standard normal quantile (inverse CDF) of a column of probabilities strictly between 0 and 1."""
    centered = f"(`{name}` - 0.5D)"
    tail_arg = f"sqrt(-ln(least(`{name}`, 1 - `{name}`)))"
    return F.expr(f"""CASE
            WHEN abs({centered}) <= 0.425D THEN {centered} * {_rational_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {centered} * {centered}")}
            WHEN {tail_arg} <= 5 THEN sign({centered}) * {_rational_sql(_TAIL_COEFFICIENTS, f"{tail_arg} - 1.6D")}
            ELSE sign({centered}) * {_rational_sql(_FAR_TAIL_COEFFICIENTS, f"{tail_arg} - 5")}
        END""")


def f_upper_tail(statistic: float, numerator_dof: int, denominator_dof: int) -> float:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    dof = denominator_dof
    scaled = numerator_dof * statistic
    return _beta_cdf(
        dof / (dof + scaled), scaled / (dof + scaled), dof / 2, numerator_dof / 2
    )


def t_two_sided(statistic: float, dof: int) -> float:
    """Return the two-sided p-value of a t statistic with ``dof`` degrees of freedom."""
    return f_upper_tail(statistic * statistic, 1, dof)


def t_critical(dof: int, confidence: float = 0.95) -> float:
    """Return the critical t value for a two-sided confidence interval, found by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if t_two_sided(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return (low + high) / 2


def _rational_sql(
    polynomials: tuple[Sequence[float], Sequence[float]], argument: str
) -> str:
    numerator, denominator = (
        _polynomial_sql(coefficients, argument) for coefficients in polynomials
    )
    return f"({numerator} / {denominator})"


def _polynomial_sql(coefficients: Sequence[float], argument: str) -> str:
    constant, *higher_order = coefficients
    if not higher_order:
        return sql_double(constant)
    return f"({sql_double(constant)} + ({argument}) * {_polynomial_sql(higher_order, argument)})"


def _beta_cdf(x: float, complement: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function using the continued fraction in DLMF 8.17.22.

    ``complement`` is ``1 - x``, passed separately to avoid losing precision when ``x`` is close to 1.
    """
    if x <= 0 or complement <= 0:
        return 0.0 if x <= 0 else 1.0
    if x * (b + 1) > complement * (a + 1):
        return 1 - _beta_cdf(complement, x, b, a)
    fraction = 1.0
    for m in range(200 + int(4 * math.sqrt(min(a, b))), -1, -1):
        even_term = (
            (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / fraction
        )
        numerator = (a + m) * (a + b + m)
        denominator = (a + 2 * m) * (a + 2 * m + 1)
        # Both branches equal ``denominator - numerator * x``. The second avoids cancellation when ``x`` is near 1.
        odd_term = (
            denominator - numerator * x
            if x < 0.5
            else a * (2 * m + 1 - b) + m * (3 * m + 2 - b) + numerator * complement
        )
        fraction = (odd_term / denominator + even_term) / (1 + even_term)
    log_x, log_complement = (
        (math.log(x), math.log1p(-x))
        if x < 0.5
        else (math.log1p(-complement), math.log(complement))
    )
    return math.exp(a * log_x + b * log_complement - _log_beta(a, b)) / (a * fraction)


def _log_beta(a: float, b: float) -> float:
    """Compute the log of the beta function, avoiding cancellation between two large log-gamma values."""
    small, large = sorted((a, b))
    if large < _STIRLING_THRESHOLD:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    lgamma_diff = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(a + b) - 1)
        - small / (12 * large * (a + b))
    )
    return math.lgamma(small) - lgamma_diff
