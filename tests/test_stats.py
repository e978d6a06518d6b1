"""Statistics, quantiles and distributions against definitions and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelbrew.operators.quantiles import exact_quantiles, running_counts


def single(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    data = [(g, float(rng.randint(-20, 20))) for g in ("a", "b") for _ in range(rng.randint(1, 60))]
    data += [("c", 4.0)]
    probs = {"p0": 0.0, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    df = spark.createDataFrame(data, "g string, value double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, ["g"], probs).collect()}
    for g in ("a", "b", "c"):
        values = np.array([v for k, v in data if k == g])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(values, p)))


def test_running_counts_match_a_sorted_list(spark):
    rng = random.Random(13)
    data = [(g, float(rng.randint(0, 40)), rng.randint(1, 5)) for g in ("a", "b", None) for _ in range(120)]
    counts = spark.createDataFrame(data, "g string, value double, _c long").groupBy("g", "value").agg(F.sum("_c").alias("_c"))
    expected = {(g, v): (sum(c for h, w, c in data if h == g and w <= v), sum(c for h, _, c in data if h == g)) for g, v, _ in data}
    assert {(r.g, r.value): (r._hi, r._n) for r in running_counts(counts, ["g"]).collect()} == expected


@pytest.mark.parametrize("accuracy", [20, 2_000])
def test_selected_quantiles_of_large_and_odd_groups(spark, accuracy):
    rng = np.random.default_rng(5)
    groups = {"normal": rng.normal(size=20_000), "ties": rng.integers(0, 3, 20_000).astype(float), "sorted": np.arange(20_000.0),
              "tail": rng.pareto(0.5, 20_000), "one": np.array([4.0]), None: np.array([1.0, -2.0])}
    data = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("one", None)]
    probs = {"low": 0.0, "p1": 0.01, "q1": 0.25, "median": 0.5, "p999": 0.999, "high": 1.0}
    df = spark.createDataFrame(pd.DataFrame(data, columns=["g", "value"]).astype({"g": object}), "g string, value double").repartition(7)
    df = df.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    found = {r.g: r for r in exact_quantiles(df, ["g"], probs, accuracy=accuracy).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert [found[g][name] for name in probs] == pytest.approx([float(np.quantile(values, p)) for p in probs.values()])
