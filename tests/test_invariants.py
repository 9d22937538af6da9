"""Laws the reports must keep, and accuracy of the estimates, on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from comparing import sf_dir
from roadlake.operators import aggregates as A
from roadlake.operators import reports as R
from roadlake.operators import sketches as K
from roadlake.operators.stats import nearest_rank
from roadlake.plans import history


@pytest.fixture(scope="module")
def hist(spark):
    df = spark.read.parquet(f"{sf_dir('sf0.01')}/accident_history.parquet").cache()
    yield df
    df.unpersist()


def total(df, col="count"):
    return df.agg(F.sum(col)).first()[0]


def test_every_aggregate_sums_to_row_count(hist):
    n = hist.count()
    for name, fn in A.AGGREGATE_TABLES.items():
        assert total(fn(hist)) == n, name
    assert total(A.humidity_ranges_nan(hist)) == n and total(A.wind_speed_ranges_kmph(hist)) == n


def test_visibility_keeps_grain_on_request(hist):
    kept = A.visibility_ranges(hist, keep_grain=True)
    assert kept.columns == ["visibility_label", "Date", "County", "State", "Country", "count"]
    assert kept.count() == A.visibility_ranges(hist).count()


def test_nearest_rank_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 500), rng.integers(0, 40, 500))]
    rows += [(3, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: (r["p50"], r["p95"]) for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in range(3):
        vals = np.sort([v for k, v in rows if k == g and v is not None])
        want = tuple(float(vals[int(np.ceil(p * len(vals))) - 1]) for p in (0.5, 0.95))
        assert got[g] == want
    assert 3 not in got


def test_distinct_estimates_within_bounds(hist):
    approx = K.approx_distinct_ids(hist).toPandas()
    exact = hist.groupBy("State", F.trunc(F.to_date("Start_Time"), "month").alias("month")).agg(
        F.count_distinct("ID").alias("exact")
    ).toPandas()
    both = approx.merge(exact, on=["State", "month"], how="outer")
    err = (both["approx_ids"] - both["exact"]).abs() / both["exact"].clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_quantile_estimates_within_rank_bounds(hist):
    got = K.approx_temperature_quantiles(hist).toPandas().set_index("State")
    temps = hist.where(F.col("Temperature_F").isNotNull()).select("State", F.col("Temperature_F").cast("double").alias("t")).toPandas()
    for state, group in temps.groupby("State"):
        vals = np.sort(group["t"].to_numpy())
        n = len(vals)
        assert got.loc[state, "readings"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got.loc[state, col]
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1, (state, q)


def test_heavy_counties(hist):
    got = {(r[0], r[1]): r[2] for r in K.approx_heavy_counties(hist).collect()}
    n = hist.count()
    exact = {(r[0], r[1]): r[2] for r in hist.where(F.col("County").isNotNull()).groupBy("State", "County").count().collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert abs(got[key] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert key not in got


def test_top_k_ranks_are_dense_and_bounded(hist):
    top = R.top_counties_per_state(hist).toPandas()
    assert top.groupby("State")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
    assert top["rank"].max() <= 5


def test_condition_folding(spark):
    from roadlake.functions.text import fold_condition

    assert fold_condition(" Light  Rain") == fold_condition("light rain") == "light rain"
    assert fold_condition("Snow – Heavy") == "snow - heavy"
    assert fold_condition("ＦＯＧ") == "fog"
    assert fold_condition(None) is None


def test_severe_model_ranks_held_out_incidents(spark):
    hist = spark.read.parquet(f"{sf_dir('sf0.1')}/accident_history.parquet")
    scored = history.severe_incident_model(spark, sf_dir("sf0.1"))
    held_out = hist.where(F.col("Start_Time") >= F.to_timestamp(F.lit("2023-11-01")))
    assert scored.count() == held_out.count()
    labelled = scored.join(
        held_out.select("ID", "Start_Time", (F.col("Severity") >= 3).cast("double").alias("label")).distinct(),
        ["ID", "Start_Time"],
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_severe", labelCol="label").evaluate(labelled)
    assert auc >= 0.58


def test_daily_street_estimates_within_bounds(hist):
    approx = K.approx_daily_distinct_streets(hist).toPandas()
    complete = hist.where(F.col("State").isNotNull() & F.col("County").isNotNull() & F.col("Street").isNotNull())
    exact = complete.groupBy(F.to_date("Start_Time").alias("Date")).agg(
        F.count_distinct("State", "County", "Street").alias("exact")
    ).toPandas()
    rows = hist.groupBy(F.to_date("Start_Time").alias("Date")).count().toPandas()
    both = approx.merge(exact, on="Date", how="left").merge(rows, on="Date")
    assert (both["rows"] == both["count"]).all()
    err = (both["approx_streets"] - both["exact"].fillna(0)).abs() / both["exact"].fillna(0).clip(lower=1)
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_one_pass_tables_equal_single_aggregates(hist):
    counted, ids = A.all_table_counts(hist)
    for name, fn in A.AGGREGATE_TABLES.items():
        one = A.table_from_counts(counted, ids, name)
        single = fn(hist)
        assert one.columns == single.columns, name
        assert one.exceptAll(single).count() == 0 and single.exceptAll(one).count() == 0, name
