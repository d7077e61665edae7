"""Drift and classification-quality statistics between a reference and a current frame.

Inputs are wide frames with the spec's feature columns, a ``label`` target
and (for quality) a ``prediction`` column.  Every statistic is an
aggregation whose partial state is combined map-side; orderings that a
statistic needs (empirical CDFs, request positions) use the range-based
helpers of :mod:`actiwave.operators.ordering`, never one task per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.functions.stats import chi2_sf, ks_p_value
from actiwave.operators.joins import join_small
from actiwave.operators.ordering import distributed_rank, running_sums
from actiwave.session import ensure_checkpoint_dir

ALPHA = 0.05
QUANTILE_GRID = 500
SKETCH_ACCURACY = 20_000


def feature_names_frame(spark, names: list[str] | None = None) -> DataFrame:
    """The spec's feature names as a frame (a fixed, small list)."""
    names = spec.FEATURE_NAMES if names is None else names
    return spark.createDataFrame([(n,) for n in names], "feature string")


def long_values(df: DataFrame, side: int, names: list[str] | None = None) -> DataFrame:
    """(side, feature, value) for every non-null feature value of ``df``."""
    names = spec.FEATURE_NAMES if names is None else names
    wide = df.select(F.lit(side).alias("side"), *[F.col(n).cast("double").alias(n) for n in names])
    return wide.unpivot(["side"], names, "feature", "value").where(F.col("value").isNotNull())


def ks_drift(reference: DataFrame, current: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Exact two-sample KS statistic and asymptotic p-value of every feature.

    Values are first counted per (feature, value) on both sides, so the
    running sums walk distinct values only; D is the largest gap between the
    two empirical CDFs, taken after each distinct value.
    """
    spark = reference.sparkSession
    values = long_values(reference, 0, names).unionByName(long_values(current, 1, names))
    counts = values.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == 0).alias("c_ref"), F.count_if(F.col("side") == 1).alias("c_cur"))
    totals = counts.groupBy("feature").agg(F.sum("c_ref").alias("n_ref"), F.sum("c_cur").alias("n_cur"))
    cum = running_sums(counts, ["feature"], "value", ["c_ref", "c_cur"])
    gaps = cum.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(F.abs(F.try_divide(F.col("cum_c_ref"), F.col("n_ref"))
                    - F.try_divide(F.col("cum_c_cur"), F.col("n_cur")))).alias("ks_stat"))
    out = feature_names_frame(spark, names).join(totals, "feature", "left").join(gaps, "feature", "left")
    return with_ks_p_value(out.select(
        "feature",
        F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
        F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur"),
        "ks_stat",
    ))


def with_ks_p_value(df: DataFrame) -> DataFrame:
    """Add the asymptotic p-value of ``ks_stat`` (null when a side is empty) and the drift flag."""
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    empty = (F.col("n_ref") == 0) | (F.col("n_cur") == 0)
    stat = F.when(empty, F.lit(None).cast("double")).otherwise(F.col("ks_stat"))
    lam = stat * F.sqrt(n * m / (n + m))
    p = ks_p_value(lam)
    return df.withColumn("ks_stat", stat).withColumn("p_value", p).withColumn("drifted", p < F.lit(ALPHA))


def ks_drift_sketch(reference: DataFrame, current: DataFrame, names: list[str] | None = None,
                    grid: int = QUANTILE_GRID, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """KS statistic of every feature from mergeable quantile summaries of both sides.

    Each side keeps ``grid + 1`` quantiles per feature from Spark's
    Greenwald-Khanna summaries, merged map-side, so the work and the shuffle
    are independent of the number of rows.  A CDF read off its quantile grid
    is exact to 1/grid plus the summary's rank error; the statistic is the
    largest gap at any grid value of either side, so it stays within
    2 * (1/grid + 1/accuracy) of the exact one.
    """
    spark = reference.sparkSession
    probs = [i / grid for i in range(grid + 1)]
    values = long_values(reference, 0, names).unionByName(long_values(current, 1, names))
    q = values.groupBy("feature").agg(
        F.count_if(F.col("side") == 0).alias("n_ref"),
        F.count_if(F.col("side") == 1).alias("n_cur"),
        F.percentile_approx(F.when(F.col("side") == 0, F.col("value")), probs, accuracy).alias("q_ref"),
        F.percentile_approx(F.when(F.col("side") == 1, F.col("value")), probs, accuracy).alias("q_cur"),
    )

    def cdf(qs: Column, x: Column) -> Column:
        below = F.size(F.filter(qs, lambda v: v <= x))
        return F.greatest(below - 1, F.lit(0)).cast("double") / F.lit(float(grid))

    points = F.array_distinct(F.concat(F.coalesce("q_ref", F.array()), F.coalesce("q_cur", F.array())))
    gaps = F.transform(points, lambda x: F.abs(cdf(F.col("q_ref"), x) - cdf(F.col("q_cur"), x)))
    stats = q.select("feature", "n_ref", "n_cur", F.array_max(gaps).alias("ks_stat"))
    out = feature_names_frame(spark, names).join(stats, "feature", "left").select(
        "feature",
        F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
        F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur"),
        "ks_stat",
    )
    return with_ks_p_value(out).drop("drifted")


def dataset_drift(drift: DataFrame, n_features: int | None = None) -> DataFrame:
    """One row: features tested, drifted ones, their share and the overall flag (share >= 0.5)."""
    n = len(spec.FEATURE_NAMES) if n_features is None else n_features
    agg = drift.agg(F.count_if(F.col("drifted")).alias("n_drifted"))
    share = F.col("n_drifted").cast("double") / F.lit(float(n))
    return agg.select(
        F.lit(n).cast("long").alias("n_features"), F.col("n_drifted").cast("long").alias("n_drifted"),
        share.alias("share_drifted"), (share >= 0.5).alias("dataset_drift"),
    )


def target_drift(reference: DataFrame, current: DataFrame, target: str = "label") -> DataFrame:
    """Chi-square test of homogeneity of the target's class counts between the two frames."""
    counts = reference.select(F.lit(0).alias("side"), F.col(target).alias("cls")).unionByName(
        current.select(F.lit(1).alias("side"), F.col(target).alias("cls"))
    ).where(F.col("cls").isNotNull()).groupBy("cls").agg(
        F.count_if(F.col("side") == 0).alias("o_ref"), F.count_if(F.col("side") == 1).alias("o_cur"))
    # One row per class: a bounded table, so the test statistic is a second aggregate over it.
    totals = counts.agg(
        F.sum("o_ref").alias("n_ref"), F.sum("o_cur").alias("n_cur"), F.count(F.lit(1)).alias("k"))
    cells = with_totals(counts, totals)
    total = (F.col("n_ref") + F.col("n_cur")).cast("double")
    col_total = (F.col("o_ref") + F.col("o_cur")).cast("double")
    e_ref = F.col("n_ref") * col_total / total
    e_cur = F.col("n_cur") * col_total / total
    term = (F.try_divide(F.pow(F.col("o_ref") - e_ref, 2), e_ref)
            + F.try_divide(F.pow(F.col("o_cur") - e_cur, 2), e_cur))
    stat = cells.groupBy("n_ref", "n_cur", "k").agg(F.sum(F.coalesce(term, F.lit(0.0))).alias("statistic"))
    stat = totals.join(stat, ["n_ref", "n_cur", "k"], "left")
    df_ = (F.col("k") - 1).cast("long")
    p = chi2_sf(F.col("statistic"), df_)
    return stat.select(
        F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
        F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur"),
        F.col("k").cast("long").alias("n_classes"), "statistic", df_.alias("df"),
        p.alias("p_value"), (p < F.lit(ALPHA)).alias("drifted"),
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table of totals to every row, as scalar subqueries (no join)."""
    out = rows
    for c in totals.columns:
        out = out.withColumn(c, totals.select(c).scalar())
    return out


def scored(current: DataFrame, target: str = "label", prediction: str = "prediction") -> DataFrame:
    return current.where(F.col(prediction).isNotNull()).select(
        F.col(target).alias("target"), F.col(prediction).alias("prediction"))


def class_representation(current: DataFrame) -> DataFrame:
    """Per class: how often it is the target and how often it is predicted."""
    rows = scored(current)
    tagged = rows.select(F.explode(F.array(
        F.struct(F.col("target").alias("class"), F.lit(1).alias("t"), F.lit(0).alias("p")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).alias("t"), F.lit(1).alias("p")),
    )).alias("e")).select("e.*").where(F.col("class").isNotNull())
    return tagged.groupBy("class").agg(
        F.sum("t").cast("long").alias("n_target"), F.sum("p").cast("long").alias("n_prediction"))


def class_confusion(current: DataFrame) -> DataFrame:
    """Per class: true and false positives and negatives (one-vs-rest)."""
    pairs = scored(current).groupBy("target", "prediction").agg(F.count(F.lit(1)).alias("c"))
    hit = F.col("target").eqNullSafe(F.col("prediction"))
    parts = pairs.select("c", F.explode(F.array(
        F.struct(F.col("target").alias("class"), F.when(hit, F.col("c")).alias("tp"),
                 F.lit(None).cast("long").alias("fp"), F.when(~hit, F.col("c")).alias("fn")),
        F.struct(F.col("prediction").alias("class"), F.lit(None).cast("long").alias("tp"),
                 F.when(~hit, F.col("c")).alias("fp"), F.lit(None).cast("long").alias("fn")),
    )).alias("e")).select("e.*").where(F.col("class").isNotNull())
    per = parts.groupBy("class").agg(
        F.coalesce(F.sum("tp"), F.lit(0)).alias("tp"), F.coalesce(F.sum("fp"), F.lit(0)).alias("fp"),
        F.coalesce(F.sum("fn"), F.lit(0)).alias("fn"))
    n = pairs.agg(F.sum("c").alias("_n"))
    return with_totals(per, n).select(
        "class", F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"),
        (F.col("_n") - F.col("tp") - F.col("fp") - F.col("fn")).cast("long").alias("tn"))


def class_quality(confusion: DataFrame) -> DataFrame:
    """Precision, recall and F1 per class; null where a denominator is 0."""
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    out = confusion.select("class", precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", F.when(F.col("precision") + F.col("recall") != 0, f1))


def model_quality(confusion: DataFrame, quality: DataFrame, n_rows: DataFrame) -> DataFrame:
    """Accuracy and macro precision, recall and F1 (a null class value counting as 0)."""
    per = confusion.select("class", "tp").join(quality, "class")
    agg = per.agg(
        F.sum("tp").alias("_tp"),
        F.avg(F.coalesce("precision", F.lit(0.0))).alias("precision_macro"),
        F.avg(F.coalesce("recall", F.lit(0.0))).alias("recall_macro"),
        F.avg(F.coalesce("f1", F.lit(0.0))).alias("f1_macro"),
    )
    return with_totals(n_rows, agg).select(
        F.col("n_rows").cast("long").alias("n_rows"),
        F.try_divide(F.coalesce(F.col("_tp"), F.lit(0)).cast("double"), F.col("n_rows")).alias("accuracy"),
        "precision_macro", "recall_macro", "f1_macro",
    )


# ------------------------------------------------------------------ last-N windows and throttling


def request_positions(requests: DataFrame, group: str = "dataset_name") -> DataFrame:
    """1-based position of every request in its dataset by (received_at, request_id)."""
    return distributed_rank(requests, [F.col("received_at"), F.col("request_id")], "position",
                            part_cols=[group])


def last_n_windows(positioned: DataFrame, n: int = 6, group: str = "dataset_name") -> DataFrame:
    """For every position i >= n, the request ids at positions i-n+1 .. i in order.

    Each request is copied into the n windows that hold it and the windows are
    grouped by their end position: a bounded group of n rows each.
    """
    copies = positioned.select(
        group, "request_id", "position",
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_off"),
    ).withColumn("end_position", F.col("position") + F.col("_off"))
    windows = copies.where(F.col("end_position") >= n).groupBy(group, "end_position").agg(
        F.array_sort(F.collect_list(F.struct("position", "request_id"))).alias("_w"),
        F.count(F.lit(1)).alias("_k"),
    ).where(F.col("_k") == n)
    return windows.select(
        group,
        F.element_at("_w", -1)["request_id"].alias("end_request_id"),
        F.col("end_position").alias("position"),
        F.transform("_w", lambda e: e["request_id"]).alias("window_request_ids"),
    )


def _next_due(windows: DataFrame, period_s: float, group: str) -> DataFrame:
    """For every full window, the first later window whose time is at least ``period_s`` after it.

    A window's successor is found by merging the window times with the
    shifted times (time + period) in one ordered pass: the successor of a
    shifted time is the next window time at or after it.
    """
    base = windows.select(group, "position", "t")
    shifted = base.select(group, F.col("position").alias("src"),
                          (F.col("t") + F.expr(f"INTERVAL {period_s} SECONDS")).alias("t"))
    # Tag 0 sorts a query before a window of the same time, so "at least period" holds.
    events = base.select(group, "t", F.lit(1).alias("tag"), F.col("position").alias("pos"),
                         F.lit(None).cast("long").alias("src")).unionByName(
        shifted.select(group, "t", F.lit(0).alias("tag"), F.lit(None).cast("long").alias("pos"), "src"))
    events = events.withColumn("is_window", F.col("tag").cast("long"))
    ranked = distributed_rank(events, [F.col("t"), F.col("tag"), F.col("pos"), F.col("src")], "_ord",
                              part_cols=[group])
    done = running_sums(ranked, [group], "_ord", ["is_window"])
    # The successor of a query is the window numbered (windows before it) + 1 in time order.
    queries = done.where(F.col("tag") == 0).select(group, "src", (F.col("cum_is_window") + 1).alias("_nth"))
    nth = done.where(F.col("tag") == 1).select(group, F.col("cum_is_window").alias("_nth"),
                                               F.col("pos").alias("nxt"))
    return queries.join(nth, [group, "_nth"], "left").select(group, F.col("src").alias("position"), "nxt")


def throttled_evaluations(windows: DataFrame, period_s: float = 3.0, group: str = "dataset_name",
                          checkpoint: bool = True) -> DataFrame:
    """Evaluations at most once per period: the first full window, then the first window at least a
    period after the previous evaluation.

    The chain of evaluations follows successor pointers from the first full
    window.  It is found by pointer doubling: jump tables for 1, 2, 4, ...
    steps are built by self-joins, then the frontier {first} is extended by
    every jump length from the longest down, which visits exactly the chain
    positions.  That takes O(log n) distributed joins and no ordered scan.
    ``windows`` holds group, position, end_request_id and t (the time).
    """
    if checkpoint:
        ensure_checkpoint_dir(windows.sparkSession)
    nxt = _next_due(windows, period_s, group)
    n_max = windows.agg(F.max("position")).first()[0] or 0
    jumps = [nxt.select(group, "position", F.col("nxt").alias("to"))]
    if checkpoint:
        jumps[0] = jumps[0].checkpoint()
    span = 1
    while span * 2 <= max(n_max, 1):
        prev = jumps[-1]
        a, b = prev.alias("a"), prev.alias("b")
        doubled = a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col("a.to") == F.col("b.position")),
                         "left").select(F.col(f"a.{group}").alias(group), F.col("a.position").alias("position"),
                                        F.col("b.to").alias("to"))
        jumps.append(doubled.checkpoint() if checkpoint else doubled)
        span *= 2
    first = windows.groupBy(group).agg(F.min("position").alias("position"))
    frontier = first
    for table in reversed(jumps):
        moved = frontier.join(table, [group, "position"], "inner").where(F.col("to").isNotNull()).select(
            group, F.col("to").alias("position"))
        frontier = frontier.unionByName(moved).distinct()
        if checkpoint:
            frontier = frontier.checkpoint()
    chain = frontier.join(windows, [group, "position"], "inner")
    numbered = distributed_rank(chain, [F.col("position")], "eval_no", part_cols=[group])
    return numbered.select(group, F.col("eval_no").cast("long").alias("eval_no"), "end_request_id",
                           F.col("t").alias("eval_time"), "position")


# ------------------------------------------------------------------ per-window drift against a fixed reference


def ks_against_reference(reference: DataFrame, current_long: DataFrame, keys: list[str],
                         names: list[str] | None = None) -> DataFrame:
    """KS statistic of many small current samples (one per ``keys`` group) against one reference.

    ``current_long`` holds (keys..., row_id, feature, value).  The reference
    CDF at every current value comes from one ordered pass over the union of
    the reference's distinct values and the current values (reference first
    on ties), so no group meets the reference row by row.  Within a group,
    D = max over current values c of |F_ref(c) - F_cur(c)| and
    |F_ref(c-) - F_cur(c-)|, which is the supremum of the CDF gap.
    """
    ref_counts = long_values(reference, 0, names).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    n_ref = ref_counts.groupBy("feature").agg(F.sum("c").alias("n_ref"))
    gkey = F.struct(*[F.col(k) for k in keys], F.col("row_id"))
    queries = current_long.where(F.col("value").isNotNull()).select(
        "feature", "value", F.lit(1).alias("tag"), F.lit(0).cast("long").alias("c"), gkey.alias("g"))
    refs = ref_counts.select("feature", "value", F.lit(0).alias("tag"), "c",
                             F.lit(None).cast(queries.schema["g"].dataType).alias("g"))
    events = refs.unionByName(queries).withColumn("_ord", F.struct("value", "tag", "g"))
    cum = running_sums(events, ["feature"], "_ord", ["c"]).where(F.col("tag") == 1)
    eq = ref_counts.select("feature", "value", F.col("c").alias("eq"))
    located = cum.join(eq, ["feature", "value"], "left").join(F.broadcast(n_ref), "feature", "left")
    located = located.select(
        "g.*", "feature", "value", F.coalesce("n_ref", F.lit(0)).alias("n_ref"),
        F.try_divide(F.col("cum_c").cast("double"), F.col("n_ref")).alias("f_le"),
        F.try_divide((F.col("cum_c") - F.coalesce("eq", F.lit(0))).cast("double"), F.col("n_ref")).alias("f_lt"))
    grouped = located.groupBy(*keys, "feature", "n_ref").agg(
        F.collect_list(F.struct("value", "f_le", "f_lt")).alias("_v"))
    m = F.size("_v").cast("double")

    def gap(e):
        le = F.size(F.filter("_v", lambda y: y["value"] <= e["value"])).cast("double") / m
        lt = F.size(F.filter("_v", lambda y: y["value"] < e["value"])).cast("double") / m
        return F.greatest(F.abs(e["f_le"] - le), F.abs(e["f_lt"] - lt))

    out = grouped.select(*keys, "feature", F.col("n_ref").cast("long").alias("n_ref"),
                         F.size("_v").cast("long").alias("n_cur"), F.array_max(F.transform("_v", gap)).alias("ks_stat"))
    return with_ks_p_value(out)


def target_drift_against_reference(reference: DataFrame, current: DataFrame, keys: list[str],
                                   target: str = "label") -> DataFrame:
    """Chi-square homogeneity test of each group's target counts against the reference counts.

    Reference classes missing from a group contribute r * m / n_ref in total
    (r their reference count, m the group size), so only the group's own
    classes are joined to the (small, per-class) reference counts.
    """
    ref = reference.where(F.col(target).isNotNull()).groupBy(F.col(target).alias("cls")).agg(
        F.count(F.lit(1)).alias("r"))
    ref_tot = ref.agg(F.sum("r").alias("n_ref"), F.count(F.lit(1)).alias("k_ref"))
    cur = current.where(F.col(target).isNotNull()).groupBy(*keys, F.col(target).alias("cls")).agg(
        F.count(F.lit(1)).alias("o"))
    # One row per class: broadcast after counting, since the label vocabulary has no fixed bound.
    cells = with_totals(join_small(cur, ref, "cls", "left"), ref_tot)
    m_per = cur.groupBy(*keys).agg(F.sum("o").alias("m"))
    cells = cells.join(m_per, keys)
    r = F.coalesce(F.col("r"), F.lit(0)).cast("double")
    t = (F.col("n_ref") + F.col("m")).cast("double")
    col_t = r + F.col("o")
    e_ref = F.col("n_ref") * col_t / t
    e_cur = F.col("m") * col_t / t
    term = F.coalesce(F.try_divide(F.pow(r - e_ref, 2), e_ref), F.lit(0.0)) + \
        F.coalesce(F.try_divide(F.pow(F.col("o") - e_cur, 2), e_cur), F.lit(0.0))
    per = cells.groupBy(*keys, "n_ref", "k_ref", "m").agg(
        F.sum(term).alias("_present"), F.sum(r).alias("_r_in"), F.count_if(F.col("r").isNull()).alias("_new"))
    absent = F.try_divide(F.col("m") * (F.col("n_ref") - F.col("_r_in")), F.col("n_ref").cast("double"))
    stat = F.col("_present") + F.coalesce(absent, F.lit(0.0))
    k = F.col("k_ref") + F.col("_new")
    p = F.when(F.col("n_ref") > 0, chi2_sf(stat, (k - 1).cast("long")))
    return per.select(*keys, "n_ref", F.col("m").cast("long").alias("n_cur"), k.cast("long").alias("n_classes"),
                      stat.alias("statistic"), p.alias("p_value"))
