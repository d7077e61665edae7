"""Tail probabilities of test statistics as Spark column expressions.

Both series are evaluated JVM-side with ``aggregate`` over a bounded
``sequence``, so a p-value costs no Python worker and stays inside codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KS_TERMS = 100
CHI2_TERMS = 60


def ks_p_value(lam: Column) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value Q(lambda) = 2 sum (-1)^(k-1) exp(-2 k^2 lambda^2).

    Below lambda = 1 the equal, fast-converging theta form
    1 - sqrt(2 pi)/lambda * sum exp(-(2k-1)^2 pi^2 / (8 lambda^2)) is summed
    instead, so both branches converge within ``KS_TERMS`` terms.  The value
    is clipped to [0, 1]; lambda = 0 gives 1 and a null lambda gives null.
    """
    ks = F.sequence(F.lit(1), F.lit(KS_TERMS))
    alternating = F.lit(2.0) * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(F.lit(2.0) * k - 1, 2) * F.lit(math.pi ** 2) / (F.lit(8.0) * lam * lam)),
    )
    raw = F.when(lam < 1.0, theta).otherwise(alternating)
    return (
        F.when(lam.isNull(), F.lit(None).cast("double"))
        .when(lam <= 0, F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)))
    )


def _lgamma_half_integer(a: Column) -> Column:
    """ln Gamma(a + 1) for a = 0, 1/2, 1, 3/2, ... as a finite sum of logs."""
    steps = F.ceil(a).cast("int")
    prod = F.aggregate(
        F.sequence(F.lit(0), F.greatest(steps - 1, F.lit(0))), F.lit(0.0),
        lambda acc, j: acc + F.when(a - j > 0, F.log(a - j)).otherwise(F.lit(0.0)),
    )
    half = F.when(F.ceil(a) != a, F.lit(0.5 * math.log(math.pi))).otherwise(F.lit(0.0))
    return prod + half


def chi2_sf(x: Column, df: Column) -> Column:
    """Upper tail of the chi-square distribution with integer ``df`` degrees of freedom at ``x``.

    Below the mean it is one minus the power series of the lower regularised
    gamma function, above it the continued fraction of the upper one.  Both
    take a number of terms that depends on ``df`` alone, however large ``x``
    is.  Null for df < 1; 1 at x = 0.
    """
    a = df.cast("double") / 2.0
    y = x / 2.0
    front = F.exp(-y + a * F.log(y) - _lgamma_half_integer(a))
    n_terms = F.ceil(a + F.lit(12.0) * F.sqrt(a) + F.lit(CHI2_TERMS)).cast("int")
    series = F.aggregate(
        F.sequence(F.lit(1), n_terms), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("s")),
        lambda st, n: F.struct((st["term"] * y / (a + n)).alias("term"), (st["s"] + st["term"] * y / (a + n)).alias("s")),
    )["s"]
    fraction = F.aggregate(
        F.sequence(n_terms, F.lit(1), F.lit(-1)), y + F.lit(2.0) * n_terms + 1 - a,
        lambda f, k: y + F.lit(2.0) * k - 1 - a - k * (k - a) / f,
    )
    q = F.when(y < a + 1, F.lit(1.0) - front * series).otherwise(front * a / fraction)
    q = F.least(F.lit(1.0), F.greatest(F.lit(0.0), q))
    return (
        F.when(x.isNull() | df.isNull() | (df < 1), F.lit(None).cast("double"))
        .when(x <= 0, F.lit(1.0))
        .otherwise(q)
    )
