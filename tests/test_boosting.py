"""Boosted trees of several classes on small made-up feature rows."""

import random

import numpy as np
import pytest

from actiwave import spec
from actiwave.ml import models as M


def _rows(spark, n, n_classes):
    """Made-up feature rows: one large feature tells the class."""
    rnd = random.Random(8)
    out = []
    for i in range(n):
        features = [rnd.random() * 0.3 for _ in spec.FEATURE_NAMES]
        features[i % n_classes * 5] += 0.4 * rnd.random()
        out.append((i, f"class {i % n_classes}", *features))
    return spark.createDataFrame(out, "feature_id long, label string, " + ", ".join(f"{c} double" for c in spec.FEATURE_NAMES))


def test_more_classes_take_no_more_jobs(spark):
    def jobs(n_classes):
        rows = _rows(spark, 60, n_classes).cache()
        rows.count()
        ran = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        before = ran()
        M.fit(rows, "gradient_boosting", {"n_estimators": 2, "max_depth": 1})
        return ran() - before

    assert jobs(10) == jobs(2)
