"""Revisions, sessions and feature rows of the signal stream, and removal of a person, on made-up deliveries and stored tables."""

import base64
import datetime
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from actiwave.plans import erasure, revisions, streamed_activity
from tests.oracle import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_and_erasure_match_sql(spark, folder):
    root = sf_dir(folder)
    assert_same(revisions.stream_window_revisions(spark, root), duck(root), revisions.STREAM_WINDOW_REVISIONS_SQL)
    assert_same(erasure.erase_subject(spark, root), duck(root), erasure.ERASE_SUBJECT_SQL)


def test_sessions_join_equal_neighbours(spark):
    draw, rows, expected = random.Random(3), [], []
    for recording in range(4):
        activities = [draw.choice(["Walk", "Rest", None]) for _ in range(60)]
        rows += [(recording, 1, 0, w, float(w), w + 0.9, a) for w, a in enumerate(activities)]
        begins = [w for w in range(60) if not w or activities[w] != activities[w - 1]]
        expected += [(recording, 1, 0, k, activities[a], float(a), b - 1 + 0.9, b - a) for k, (a, b) in enumerate(zip(begins, [*begins[1:], 60]))]
    df = spark.createDataFrame(rows, "file_id long, subject_id long, data_id long, window_idx int, first_time double, last_time double, activity string")
    assert sorted(map(str, map(tuple, streamed_activity.sessions(df.repartition(5)).collect()))) == sorted(map(str, expected))


def test_a_removed_person_is_gone_from_all_tables_at_once(spark, tmp_path):
    root, out = sf_dir("odd"), str(tmp_path)
    subject = erasure.most_streamed_subject(spark, root)
    first = {row["table_name"]: tuple(row)[1:] for row in erasure.erase_subject(spark, root, subject, out).collect()}
    kept = erasure.current_tables(spark, out)
    assert sum(removed for _, removed, _ in first.values()) > 0 and all(a == b + c for a, b, c in first.values())
    for name in ("sensor_samples", "window_features"):
        before, after = spark.read.parquet(f"{root}/{name}.parquet"), spark.read.parquet(f"{kept}/{name}.parquet")
        assert before.schema == after.schema and after.exceptAll(before).count() == 0
    second = erasure.erase_subject(spark, kept, subject, out)
    assert second.agg(F.sum("n_removed")).first()[0] == 0 and erasure.current_tables(spark, out) != kept
    assert erasure.erase_subject(spark, root, -1).agg(F.sum("n_removed")).first()[0] == 0
