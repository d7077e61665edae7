"""Recording manifest, holdout and split audit against DuckDB; split invariants."""

import pytest
from pyspark.sql import functions as F

from actiwave.operators import splits as S
from actiwave.plans import splits
from tests.oracle import assert_same, duck, sf_dir

CASES = [
    (splits.recording_manifest, splits.RECORDING_MANIFEST_SQL),
    (splits.split_holdout, splits.SPLIT_HOLDOUT_SQL),
    (splits.split_audit, splits.SPLIT_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_manifest_is_subject_disjoint_and_complete(spark, folder):
    m = splits.split_manifest(spark, sf_dir(folder))
    per_subject = m.groupBy("subject_id").agg(F.count_distinct("dataset_group").alias("g")).collect()
    assert all(r.g == 1 for r in per_subject)
    files = splits.recording_manifest(spark, sf_dir(folder))
    assert m.count() == files.count()


def _subjects(spark, counts):
    """Made-up subjects: (subject_id, files_in_subject, first_rank)."""
    rows = [(i + 1, c, i + 1) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "subject_id long, files_in_subject long, first_rank long")


def test_validation_quota_fill_and_adjust(spark):
    # 3 held-out singles, then subjects with 4, 3, 2 and many singles.
    counts = [1, 1, 1, 4, 3, 2, 2] + [1] * 30
    subj = _subjects(spark, counts)
    held = S.holdout(subj, n_single=3, n_double=0, n_simulate=1)
    assert sorted(r.subject_id for r in held.collect()) == [1, 2, 3]
    val = S.validation(subj, held, {4: 1, 3: 1, 2: 1}, desired_files=20, desired_subjects=15, tol=1)
    rows = val.collect()
    steps = {r.subject_id: r.step for r in rows}
    assert steps[4] == "quota" and steps[5] == "quota" and steps[6] == "quota"
    assert len(rows) == 15
    assert sum(r.files_in_subject for r in rows) >= 20


def test_validation_strict_fails_when_short(spark):
    subj = _subjects(spark, [1, 1, 1])
    held = S.holdout(subj, n_single=1, n_double=0, n_simulate=1)
    with pytest.raises(Exception):
        S.validation(subj, held, {4: 1}, 2, 2, 1, strict=True).collect()
