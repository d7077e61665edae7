"""Raw upload jobs against their DuckDB statements; storage skips and overwrites by recording."""

import tempfile

import pytest

from actiwave.plans import ingest as I
from tests.oracle import assert_same, duck, sf_dir

CASES = [
    (I.build_interim_samples, I.BUILD_INTERIM_SAMPLES_SQL),
    (I.sensor_align_job, I.SENSOR_ALIGN_SQL),
    (I.recording_audit, I.RECORDING_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_rerun_skips_and_overwrite_replaces(spark):
    root = sf_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="interim-")
    first = I.build_interim_samples(spark, root, out).count()
    again = I.build_interim_samples(spark, root, out).count()
    assert first == again
    replaced = I.build_interim_samples(spark, root, out, overwrite=True).count()
    assert replaced == first


def test_schema_is_validated(spark):
    bad = spark.createDataFrame([(1, "x")], "subject_id long, recordings string")
    with pytest.raises(ValueError):
        I.validate_uploads(bad)
