"""Chi-square tails against known values, at small and very large statistics."""

import math

import pytest
from pyspark.sql import functions as F

from actiwave.functions.stats import chi2_sf


def test_chi_square_tail(spark):
    cases = [(x, df) for df in (1, 2, 3, 4, 10, 25) for x in (0.0, 0.1, 1.0, 3.0, 9.5, 24.0, 60.0, 1e12)]
    rows = spark.createDataFrame(cases, "x double, df int").select("x", "df", chi2_sf(F.col("x"), F.col("df")).alias("q")).collect()
    for r in rows:
        y, odd = r.x / 2, r.df % 2
        # The tail rises by one term for every two degrees of freedom.
        expected = math.erfc(math.sqrt(y)) if odd else math.exp(-y)
        for k in range(1, (r.df + 1) // 2):
            a = k - odd / 2
            expected += math.exp(-y + a * math.log(y) - math.lgamma(a + 1)) if y else 0.0
        assert r.q == pytest.approx(expected, rel=1e-9, abs=1e-12), (r.x, r.df)
