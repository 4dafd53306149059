"""Properties of the operators, checked against brute force on rows built here
or on the small test tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from adloom.functions.numbering import top_k_per_group, with_global_position
from adloom.operators import campaigns, keywords, masking, models
from adloom.plans import masked_refresh
from adloom.sources.tables import table_scan
from tests.conftest import data_root


def test_new_rows_only_drops_repeats_and_stored(spark):
    incoming = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "v long")
    existing = spark.createDataFrame([(3,), (None,)], "v long")
    assert [r.v for r in masking.new_rows_only(incoming, existing).collect()] == [2]
    kept = sorted(r.v for r in masking.new_rows_only(incoming, existing, keep_one_copy=True).collect())
    assert kept == [1, 2]


def test_new_rows_only_nan_equals_nan(spark):
    incoming = spark.createDataFrame([(float("nan"),), (1.0,)], "v double")
    existing = spark.createDataFrame([(float("nan"),)], "v double")
    assert [r.v for r in masking.new_rows_only(incoming, existing).collect()] == [1.0]


def test_new_rows_only_narrowing_keeps_the_result(spark):
    rng = random.Random(8)
    days = [None, "2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04"]
    vals = [None, 1.0, float("nan"), 2.0]

    def rows(n):
        return [(rng.choice(days), rng.choice(vals), rng.randrange(2)) for _ in range(n)]

    schema = "d string, x double, k long"
    incoming = spark.createDataFrame(rows(80), schema).withColumn("d", F.to_date("d"))
    existing = spark.createDataFrame(rows(120), schema).withColumn("d", F.to_date("d"))
    plain = masking.new_rows_only(incoming, existing).collect()
    narrowed = masking.new_rows_only(incoming, existing, narrow_by=["d"]).collect()
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(plain, key=key) == sorted(narrowed, key=key)


def test_global_position_matches_sort(spark):
    rng = random.Random(3)
    values = [rng.randrange(0, 500) for _ in range(2000)] + [10 ** 12, -5]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k long, i long")
    got = with_global_position(df, ["k", "i"], "pos", total="n", partitions=16) \
        .orderBy("pos").select("k", "i", "pos", "n").collect()
    expected = sorted((v, i) for i, v in enumerate(values))
    assert [(r.k, r.i) for r in got] == expected
    assert [r.pos for r in got] == list(range(len(values)))
    assert {r.n for r in got} == {len(values)}


def test_global_position_over_shuffled_wide_input(spark):
    # Input straight out of an aggregation, with columns the counts do not
    # need: numbering must still be exact, and agree when used twice.
    base = spark.range(20000).select(((F.col("id") * 7919) % 6000).alias("k"), F.col("id"))
    wide = base.groupBy("k").agg(F.max("id").alias("v"), F.count("*").alias("c")) \
        .withColumn("pad", F.repeat(F.lit("x"), 40))
    numbered = with_global_position(wide, ["k"], "pos", total="n", partitions=8)
    got = numbered.select("k", "pos", "n").collect()
    assert sorted((r.pos, r.k) for r in got) == list(enumerate(range(6000)))
    assert {r.n for r in got} == {6000}
    lo = numbered.agg(F.min("pos")).first()[0]
    both = numbered.select("k", "pos").join(numbered.select("k", F.col("pos").alias("pos2")), "k")
    assert lo == 0 and both.where(F.col("pos") != F.col("pos2")).count() == 0


def test_global_position_with_one_outlying_key(spark):
    # Keys packed in a narrow range plus one far outlier: equal-width ranges
    # would put nearly every row in one partition; sampled ranges do not.
    values = list(range(5000)) + [10 ** 15]
    df = spark.createDataFrame([(v,) for v in values], "k long")
    numbered = with_global_position(df, ["k"], "pos", partitions=8)
    sizes = [r["c"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("c"))
             .collect()]
    assert max(sizes) < len(values) / 2
    assert [r.pos for r in numbered.orderBy("k").collect()] == list(range(len(values)))


def test_top_k_per_group_with_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randrange(20)}", rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score long, id long")
    got = top_k_per_group(df, ["g"], [F.desc("score"), "id"], 7, ["id"], salt_buckets=8).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "score", "id"]).sort_values(["g", "score", "id"],
                                                                       ascending=[True, False, True])
    expected = pdf.groupby("g").head(7)
    key = ["g", "score", "id"]
    assert got.sort_values(key).reset_index(drop=True).equals(expected.sort_values(key).reset_index(drop=True))


def test_experiment_split_halves(spark, root):
    kw = keywords.bid_increase_keywords(table_scan(spark, root, "keyword_stats"))
    split = keywords.experiment_split(kw, seed=42).toPandas()
    n = kw.select("Keyword").distinct().count()
    assert len(split) == n
    assert (split["group"] == "control").sum() == n // 2
    again = keywords.experiment_split(kw, seed=42).toPandas()
    assert split.sort_values("keyword").reset_index(drop=True).equals(again.sort_values("keyword").reset_index(drop=True))


def test_reallocation_conserves_cost(spark, root):
    stats = table_scan(spark, root, "ad_stats")
    total = campaigns.campaign_scenarios(stats, days=21).agg(F.sum("cost")).first()[0]
    moved = campaigns.budget_reallocation(stats).agg(F.sum("new_budget")).first()[0]
    assert abs(total - moved) < 1e-6 * max(1.0, abs(total))


def test_holdout_flag_depends_on_id_and_seed_alone(spark, root):
    samples = models.usable_samples(table_scan(spark, root, "regression_samples"), targets=())

    def held_out(rows, seed):
        return {r.sample_id for r in models.holdout_split(rows, seed=seed).where("holdout").collect()}

    ids = held_out(samples, 42)
    assert 0.19 <= len(ids) / samples.count() <= 0.21
    half = samples.where("sample_id % 2 = 0")
    assert held_out(half, 42) == {i for i in ids if i % 2 == 0}
    assert held_out(samples, 43) != ids


def test_step_sums_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = models._shapes(5, (5, 5), 2)
    w = models._init(shapes, rng)
    x, y = rng.normal(size=(30, 5)), rng.normal(size=(30, 2))

    def outputs(weights):
        return models._forward(x, models._unpack(weights, shapes))[-1].ravel()

    eps = 1e-6
    jacobian = np.column_stack([(outputs(w + e) - outputs(w - e)) / (2 * eps) for e in np.eye(len(w)) * eps])
    error = outputs(w) - y.ravel()
    sums = models.step_sums(w, x, y, shapes)
    assert sums[0] == 30 and np.isclose(sums[1], 0.5 * error @ error)
    assert np.allclose(sums[2:2 + len(w)], jacobian.T @ error, atol=1e-5)
    assert np.allclose(sums[2 + len(w):].reshape(len(w), -1), jacobian.T @ jacobian, atol=1e-5)


def test_holdout_metrics_match_a_closed_form_fit(spark, root):
    """Holdout metrics take any fitted model: with least squares fitted in
    numpy on the training rows, Spark's figures equal numpy's exactly."""
    samples = models.usable_samples(models.holdout_split(
        models.usable_samples(table_scan(spark, root, "regression_samples"), targets=())))
    pdf = samples.select("sample_id", "holdout", *models.FEATURES, *models.TARGETS).toPandas()
    train, test = pdf[~pdf["holdout"]], pdf[pdf["holdout"]]

    def design(frame):
        return np.column_stack([np.ones(len(frame)), frame[list(models.FEATURES)].to_numpy(float)])

    coef, *_ = np.linalg.lstsq(design(train), train[list(models.TARGETS)].to_numpy(float), rcond=None)
    preds = []
    for j, t in enumerate(models.TARGETS):
        e = F.lit(float(coef[0, j]))
        for i, f in enumerate(models.FEATURES):
            e = e + F.col(f) * F.lit(float(coef[i + 1, j]))
        preds.append(e.alias(f"{t}_pred"))
    got = {r.target: r for r in models.holdout_metrics(samples.select("*", *preds)).collect()}
    fitted = design(test) @ coef
    for j, t in enumerate(models.TARGETS):
        y = test[t].to_numpy(float)
        mse = float(np.mean((fitted[:, j] - y) ** 2))
        assert (got[t].n_train, got[t].n_test) == (len(train), len(test))
        assert abs(got[t].mse - mse) <= 1e-9 * max(1.0, mse)
        assert abs(got[t].r2 - (1 - mse / float(np.var(y)))) <= 1e-9


def test_training_is_the_same_however_rows_are_spread(spark, root):
    samples = models.usable_samples(models.holdout_split(
        models.usable_samples(table_scan(spark, root, "regression_samples"), targets=())))
    found = []
    for partitions in (1, 8):
        model = models.fit_mlp_models(samples.repartition(partitions), {"m": ~F.col("holdout")})["m"]
        metrics = models.holdout_metrics(samples.select("*", *model.prediction_columns())).orderBy("target").collect()
        assert all(r.r2 >= 0.8 for r in metrics), metrics
        assert model.iterations <= 10_000
        found.append([r.r2 for r in metrics])
    assert np.allclose(found[0], found[1], atol=0.01)


def test_training_passes_over_partitions_without_training_rows(spark):
    rows = spark.range(0, 400, 1, 4).select("id", *[F.rand(i).alias(c) for i, c in enumerate(
        (*models.FEATURES, *models.TARGETS))])
    fitted = models.fit_mlp_models(rows, {"later": F.col("id") >= 150, "none": F.lit(False)},
                                   config=models.MlpConfig(max_iterations=3))
    assert fitted["later"].iterations == 3 and fitted["later"].loss < 2
    assert np.isnan(fitted["none"].loss)


def test_masked_refresh_rerun_adds_nothing(spark, small_root):
    stats = table_scan(spark, small_root, "ad_stats")
    base = tempfile.mkdtemp(prefix="adloom-mask-")
    map_path, target = os.path.join(base, "map"), os.path.join(base, "masked")
    table_scan(spark, small_root, "campaign_map").write.parquet(map_path)
    first = masked_refresh.refresh_masked_stats(stats, map_path, target, "campaign").first()
    second = masked_refresh.refresh_masked_stats(stats, map_path, target, "campaign").first()
    assert first.rows_added > 0
    assert (second.map_rows_added, second.rows_added) == (0, 0)
    assert second.target_rows == first.target_rows


def test_data_root_layout():
    assert os.path.isdir(data_root("sf0.001"))


def test_weekly_roas_trend_edges(spark):
    # Campaign 1: weeks 2025-1 and 2025-3 (2025-2 skipped); campaign 2: zero cost, NaN value.
    rows = [(1, "2025-01-06", 2_000_000, 4.0), (1, "2025-01-07", 2_000_000, 4.0),
            (1, "2025-01-20", 1_000_000, 3.0), (2, "2025-01-20", 0, float("nan"))]
    stats = spark.createDataFrame(rows, "campaign_id long, d string, metrics_cost_micros long, "
                                        "metrics_conversions_value double") \
        .withColumn("segments_date", F.to_date("d")).drop("d")
    got = [tuple(r) for r in campaigns.weekly_roas_trend(stats, as_of="2025-01-31", weeks=12).collect()]
    assert got == [(1, "2025-1", 8.0, 4.0, 2.0, None, None),
                   (1, "2025-3", 3.0, 1.0, 3.0, "2025-1", 1.0),
                   (2, "2025-3", 0.0, 0.0, None, None, None)]


def test_row_model_scoring_equals_literal_scoring(spark):
    import numpy as np
    from pyspark.sql.types import IntegerType, StructField, StructType
    rng = np.random.default_rng(4)
    n_w = len(models._init(models._shapes(5, (5, 5), 2), rng))

    def model():
        return models.MlpModel(models.FEATURES, models.TARGETS, (5, 5), rng.normal(size=n_w).tolist(),
                               rng.normal(size=5).tolist(), rng.uniform(0.5, 2, size=5).tolist(),
                               rng.normal(size=2).tolist(), rng.uniform(0.5, 2, size=2).tolist(), 0, 0.0)

    ms = [model(), model(), model()]
    rows = [(int(rng.integers(0, 3)), *rng.normal(size=5).tolist()) for _ in range(50)]
    df = spark.createDataFrame(rows, "m int, v1 double, v2 double, v3 double, v4 double, v5 double")
    schema = StructType([StructField("m", IntegerType()), StructField("_p", models.PARAMS_TYPE)])
    params = spark.createDataFrame([(i, m.params_row()) for i, m in enumerate(ms)], schema)
    by_row = models.predict_by_row_model(df.join(params, "m"), "_p").select("m", "v1", "v6_pred", "v7_pred")
    literal = None
    for i, m in enumerate(ms):
        part = df.where(F.col("m") == i).select("m", "v1", *m.prediction_columns())
        literal = part if literal is None else literal.unionByName(part)
    key = ["m", "v1"]
    a = by_row.orderBy(*key).collect()
    b = literal.orderBy(*key).collect()
    assert len(a) == 50 and [tuple(r) for r in a] == [tuple(r) for r in b]


def test_contiguous_folds_brute_force(spark):
    rng = random.Random(21)
    ids = rng.sample(range(10 ** 9), 1003) + [10 ** 15]
    df = spark.createDataFrame([(i,) for i in ids], "sample_id long")
    got = {r.sample_id: r.fold for r in models.contiguous_folds(df, k=10).collect()}
    ordered = sorted(ids)
    n = len(ordered)
    assert got == {sid: (pos * 10) // n for pos, sid in enumerate(ordered)}
    sizes = [list(got.values()).count(f) for f in range(10)]
    assert max(sizes) - min(sizes) <= 1


def test_mapping_extension_is_dense_one_to_one_and_keeps_old_numbers(spark):
    # Made-up map: numbered names, one name without digits (ignored).
    mapping = spark.createDataFrame(
        [("11", "campaign_name_3", "c_id_3"), ("12", "campaign_name_7", "c_id_7"), ("13", "legacy", "c_id_x")],
        "campaign_id string, campaign_name string, new_campaign_id string")
    new_ids = spark.createDataFrame([(40,), (5,), (900,)], "campaign_id long")
    ext = {r.campaign_id: (r.campaign_name, r.new_campaign_id)
           for r in masking.extend_campaign_mapping(new_ids, mapping).collect()}
    assert ext == {"5": ("campaign_name_8", "c_id_8"), "40": ("campaign_name_9", "c_id_9"),
                   "900": ("campaign_name_10", "c_id_10")}
    grown = mapping.unionByName(spark.createDataFrame(
        [(k, *v) for k, v in ext.items()], "campaign_id string, campaign_name string, new_campaign_id string"))
    more = masking.extend_campaign_mapping(spark.createDataFrame([(1,)], "campaign_id long"), grown).collect()
    assert [(r.campaign_id, r.campaign_name) for r in more] == [("1", "campaign_name_11")]
    empty = spark.createDataFrame([], "campaign_id string, campaign_name string, new_campaign_id string")
    first = masking.extend_campaign_mapping(new_ids, empty).collect()
    assert sorted(r.new_campaign_id for r in first) == ["c_id_2", "c_id_3", "c_id_4"]


def test_budget_pacing_band_edges(spark):
    from adloom.operators import budgets as bd
    d = dt.date(2025, 1, 20)
    # Made-up stats: campaigns 1-5 on budgets 10-50 (budget 40 has no amount, 50 is zero).
    stats = spark.createDataFrame(
        [(1, 10, 7, d, 800_000), (2, 20, 7, d, 1_200_000), (3, 30, 7, d, 500_000), (3, 30, 7, d, 1_000_000),
         (4, 40, 7, d, 100), (5, 50, 7, d, 100)],
        "campaign_id long, campaign_budget_id long, customer_id long, segments_date date, metrics_cost_micros long")
    budgets = spark.createDataFrame(
        [(b, 7, "DAILY", a) for b, a in [(10, 1_000_000), (20, 1_000_000), (30, 1_000_000), (40, None), (50, 0)]],
        "campaign_budget_id long, customer_id long, campaign_budget_period string, campaign_budget_amount_micros long")
    got = {r.campaign_id: (r.spend, r.daily_budget, r.pacing)
           for r in bd.budget_pacing(stats, budgets, as_of="2025-01-31").collect()}
    assert got == {1: (0.8, 1.0, "on"), 2: (1.2, 1.0, "on"), 3: (1.5, 1.0, "over"),
                   4: (0.0001, None, "unknown"), 5: (0.0001, 0.0, "unknown")}
