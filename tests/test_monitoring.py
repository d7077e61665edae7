"""Monitoring jobs against their DuckDB statements; the sketch against the exact statistic."""

import pytest
from pyspark.sql import functions as F

from actiwave.plans import monitoring as M
from tests.oracle import assert_same, duck, sf_dir

CASES = [
    (M.feature_drift, M.FEATURE_DRIFT_SQL),
    (M.dataset_drift, M.DATASET_DRIFT_SQL),
    (M.target_drift, M.TARGET_DRIFT_SQL),
    (M.class_representation, M.CLASS_REPRESENTATION_SQL),
    (M.class_confusion, M.CLASS_CONFUSION_SQL),
    (M.class_quality, M.CLASS_QUALITY_SQL),
    (M.model_quality, M.MODEL_QUALITY_SQL),
    (M.monitor_metrics, M.MONITOR_METRICS_SQL),
    (M.monitor_last_n, M.MONITOR_LAST_N_SQL),
    (M.monitor_throttle, M.MONITOR_THROTTLE_SQL),
    (M.quality_per_evaluation, M.QUALITY_PER_EVALUATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sketch_within_tolerance(spark, folder):
    root = sf_dir(folder)
    exact = {r.feature: r for r in M.feature_drift(spark, root).collect()}
    approx = M.feature_drift_sketch(spark, root).collect()
    assert len(approx) == len(exact) == 65
    for r in approx:
        e = exact[r.feature]
        assert (r.n_ref, r.n_cur) == (e.n_ref, e.n_cur)
        if e.ks_stat is None:
            assert r.ks_stat is None
        else:
            assert abs(r.ks_stat - e.ks_stat) <= 0.01


def test_ks_matches_brute_force(spark):
    from actiwave.operators import monitor as MO
    from actiwave import spec
    import random
    rnd = random.Random(7)
    names = spec.FEATURE_NAMES[:2]
    # Small made-up samples with ties and nulls.
    ref = [(rnd.choice([0.0, 0.5, 1.0, rnd.random()]), None) for _ in range(40)]
    cur = [(rnd.choice([0.0, 1.0, rnd.random() ** 2]), rnd.random()) for _ in range(25)]
    schema = f"{names[0]} double, {names[1]} double"
    d = MO.ks_drift(spark.createDataFrame(ref, schema), spark.createDataFrame(cur, schema), names).collect()
    by = {r.feature: r for r in d}
    a = [x for x, _ in ref]
    b = [x for x, _ in cur]
    pts = sorted(set(a + b))
    want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in pts)
    assert abs(by[names[0]].ks_stat - want) < 1e-12
    assert by[names[1]].ks_stat is None and by[names[1]].n_ref == 0


def test_monitor_service_matches_per_window_statistics(spark):
    from actiwave.operators import monitor as MO
    root = sf_dir("sf0.01")
    out = {(r.eval_no, r.name): r.value for r in M.monitor_service(spark, root).collect()}
    evals = M.monitor_throttle(spark, root).orderBy("eval_no").collect()
    assert evals and {k[0] for k in out} == {e.eval_no for e in evals}
    windows = {r.end_request_id: r.window_request_ids for r in M.monitor_last_n(spark, root).collect()}
    ref = M.reference_rows(spark, root)
    for e in evals[:2]:
        cur = M.current_rows(spark, root).where(F.col("request_id").isin(windows[e.end_request_id]))
        exact = MO.ks_drift(ref, cur).collect()
        n_drifted = sum(1 for r in exact if r.drifted)
        assert out[(e.eval_no, "n_drifted")] == n_drifted
        td = MO.target_drift(ref, cur).first()
        assert out[(e.eval_no, "target_drift_p_value")] == pytest.approx(td.p_value, abs=1e-9)


def test_drift_per_evaluation_equals_separate_comparisons(spark):
    """Each evaluation's values are those of comparing its six rows with the reference by themselves."""
    from actiwave.operators import monitor as MO
    root = sf_dir("sf0.01")
    got = {r.eval_no: r for r in M.monitor_drift_per_evaluation(spark, root).collect()}
    windows = {r.end_request_id: r.window_request_ids for r in M.monitor_last_n(spark, root).collect()}
    evaluations = M.monitor_throttle(spark, root).orderBy("eval_no").collect()
    assert sorted(got) == [e.eval_no for e in evaluations]
    reference, current = M.reference_rows(spark, root).cache(), M.current_rows(spark, root).cache()
    assert reference.count() > 0
    for e in (evaluations[0], evaluations[len(evaluations) // 2]):
        rows = current.where(F.col("request_id").isin(windows[e.end_request_id]))
        drifted = MO.ks_drift(reference, rows).where("drifted").count()
        p = MO.target_drift(reference, rows).first().p_value
        row = got[e.eval_no]
        assert (row.n_current, row.n_drifted, row.eval_time) == (rows.count(), drifted, e.eval_time)
        assert row.share_drifted == pytest.approx(drifted / 65)
        assert row.target_p_value == (pytest.approx(p) if p is not None else 1.0)


def _split_in_file_order(spark, root, table, parts):
    """The table cut into several files in stored order (late rows stay late), as a stream would see them."""
    import os
    import tempfile
    from pyspark.sql import Window
    rows = spark.read.parquet(os.path.join(root, f"{table}.parquet")).withColumn("_o", F.monotonically_increasing_id())
    ordered = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("_o")) - 1)
    flat = tempfile.mkdtemp(prefix=f"{table}-")
    for p in range(parts):
        src = tempfile.mkdtemp(prefix="part-")
        ordered.where(F.col("_part") == p).orderBy("_o").drop("_o", "_part").coalesce(1).write.mode(
            "overwrite").parquet(src)
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(flat, f"part-{p:03d}.parquet"))
    return flat


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_streamed_last_n_equals_batch(spark, folder):
    import os
    import tempfile
    from actiwave.streaming import last_n as LN
    root = sf_dir(folder)
    want = sorted((r.dataset_name, r.position, r.end_request_id, tuple(r.window_request_ids))
                  for r in M.monitor_last_n(spark, root).collect())
    src = _split_in_file_order(spark, root, "monitor_requests", 4)
    schema = spark.read.parquet(os.path.join(root, "monitor_requests.parquet")).schema
    for per_trigger in (1, 3):
        out = tempfile.mkdtemp(prefix="last-n-")
        LN.run_last_n(spark, src, out, schema, max_files_per_trigger=per_trigger)
        got = sorted((r.dataset_name, r.position, r.end_request_id, tuple(r.window_request_ids))
                     for r in LN.latest_windows(spark, out).collect())
        assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_streamed_throttle_equals_batch(spark, folder):
    import os
    import tempfile
    from actiwave.streaming import last_n as LN
    root = sf_dir(folder)
    want = sorted((r.dataset_name, r.eval_no, r.end_request_id) for r in M.monitor_throttle(spark, root).collect())
    src = _split_in_file_order(spark, root, "monitor_requests", 4)
    schema = spark.read.parquet(os.path.join(root, "monitor_requests.parquet")).schema
    for per_trigger in (1, 3):
        out = tempfile.mkdtemp(prefix="throttle-")
        LN.run_throttle(spark, src, out, schema, max_files_per_trigger=per_trigger)
        got = sorted((r.dataset_name, r.eval_no, r.end_request_id) for r in LN.latest_evaluations(spark, out).collect())
        assert got == want


def test_streamed_requests_of_any_age_take_their_place(spark, tmp_path):
    from datetime import datetime, timedelta, timezone
    from actiwave.streaming import last_n as LN
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    source, windows, evals = (str(tmp_path / name) for name in ("requests", "windows", "evaluations"))
    schema = "dataset_name string, request_id long, received_at timestamp"
    # Made-up requests, one an hour: two are logged many hours late, one of them twice.
    for hours in ([h for h in range(20) if h not in (2, 9)], [2], [9, 2]):
        spark.createDataFrame([("a", h, start + timedelta(hours=h)) for h in hours], schema).coalesce(1).write.mode("append").parquet(source)
        LN.run_last_n(spark, source, windows, schema)
        LN.run_throttle(spark, source, evals, schema, period_s=3 * 3600)
    assert sorted((r.position, r.end_request_id, r.window_request_ids) for r in LN.latest_windows(spark, windows).collect()) == [
        (h + 1, h, list(range(h - 5, h + 1))) for h in range(5, 20)]
    assert sorted((r.eval_no, r.end_request_id) for r in LN.latest_evaluations(spark, evals).collect()) == [
        (k + 1, h) for k, h in enumerate(range(5, 20, 3))]
