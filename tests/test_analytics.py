"""Queries without an exact SQL statement, checked against brute force or their laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators import components, groups, quantiles
from panelkit.operators.components import connected_components
from panelkit.operators.quantiles import exact_median
from panelkit.plans import epidemic as E
from panelkit.plans import housing as H
from panelkit.plans import primitives as P
from panelkit.plans.profile import HOUSING_PROFILE_SQL, profile, table_profile
from panelkit.functions import city_key, normalize_name
from panelkit.session import written
from tests.compare import assert_same_rows


def _rank_ok(values, q, got, n):
    """A value whose 1-based ascending rank lies within 1% of n of q*n, rounding outward."""
    values = np.sort(np.asarray(values, dtype=float))
    lo = math.floor(q * n - 0.01 * n)
    hi = math.ceil(q * n + 0.01 * n)
    ranks = np.nonzero(values == got)[0] + 1
    return any(max(1, lo) <= r <= max(1, hi) for r in ranks) or (len(ranks) and ranks.min() <= max(1, hi) and ranks.max() >= max(1, lo))


def test_daily_cases_quantiles_within_rank_error(spark, odd):
    got = E.covid_daily_cases_quantiles(spark, odd).collect()
    rows = E.country_rows(E._deaths(spark, odd)).select("location", "new_cases").toPandas()
    for r in got:
        vals = rows[rows.location == r.location].new_cases.dropna().to_numpy()
        assert r.value_count == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, len(vals)), (r.location, q, v)


def test_price_quantiles_within_rank_error(spark, odd):
    got = H.housing_price_quantiles(spark, odd).collect()
    clean = H.cleaned_sales(spark, odd).select(city_key("PropertySplitCity").alias("city"), "SalePrice").toPandas()
    for r in got:
        vals = clean[clean.city == r.city].SalePrice.dropna().to_numpy()
        assert r.sale_count == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, v, len(vals)), (r.city, q, v)


def test_distinct_owners_within_five_percent(spark, odd):
    got = {r.city: r for r in H.housing_distinct_owners_approx(spark, odd).collect()}
    clean = H.cleaned_sales(spark, odd).select(
        city_key("PropertySplitCity").alias("city"), "OwnerName", normalize_name("OwnerName").alias("o")
    ).toPandas()
    clean = clean[clean.city.notna() & clean.OwnerName.notna()]
    for city, g in clean.groupby("city"):
        exact = g.o.nunique()
        assert got[city].sale_count == len(g)
        assert abs(got[city].distinct_owners - exact) <= 0.05 * exact


def test_median_of_a_group_whose_bracket_misses(spark, monkeypatch):
    rows = [("a", float(i * i % 101)) for i in range(1000)] + [("b", 1.0), ("b", 4.0), ("c", 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    expected = sorted(map(tuple, exact_median(df, "g", "v").collect()))
    monkeypatch.setattr(quantiles, "MARGIN", -20.0)  # the bracket's ends trade places, so nothing is inside
    assert sorted(map(tuple, exact_median(df, "g", "v", accuracy=100).collect())) == expected
    values = np.array([v for g, v in rows if g == "a"])
    assert expected == [("a", 1000, float(np.median(values))), ("b", 2, 2.5), ("c", 1, 7.0)]


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.normal(size=1001)] + [("b", float(x)) for x in rng.integers(0, 5, size=400)]
    rows += [("c", 1.0), ("c", 2.0), ("d", 7.0)]
    # Made-up heavy ties: most of the group equals the median, the rest spread out.
    rows += [("e", 1.0)] * 900 + [("e", float(x)) for x in rng.normal(size=300)] + [("e", None)] * 5
    rows += [("f", float(x)) for x in rng.integers(0, 3, size=5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["count"], r["median"]) for r in exact_median(df, "g", "v", accuracy=100).collect()}
    assert got == {r["g"]: (r["count"], r["median"]) for r in exact_median(df, "g", "v").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    assert set(got) == set(pdf.g)
    for g, grp in pdf.groupby("g"):
        assert got[g][0] == len(grp)
        assert math.isclose(got[g][1], float(np.median(grp.v)), rel_tol=1e-12)


def test_connected_components_against_union_find(spark):
    # Made-up parcel/owner links: a chain, a star and an isolated parcel.
    edges = [("p1", "o1"), ("p2", "o1"), ("p2", "o2"), ("p3", "o2"), ("p5", "o3"), ("p6", "o3"), ("p7", "o3")]
    e = spark.createDataFrame(edges + [("p4", None), (None, "o9")], "ParcelID string, owner string")
    got = {r.ParcelID: (r.component, r.component_size) for r in connected_components(e, "ParcelID", "owner").collect()}
    assert got == {
        "p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3), "p4": ("p4", 1),
        "p5": ("p5", 3), "p6": ("p5", 3), "p7": ("p5", 3),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_owner_groups_against_union_find(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.ParcelID: (r.group_id, r.group_size) for r in H.housing_owner_groups(spark, base).collect()}
    clean = H.cleaned_sales(spark, base).select("ParcelID", normalize_name("OwnerName").alias("o")).toPandas()
    clean = clean[clean.ParcelID.notna()]
    parent = {p: p for p in clean.ParcelID.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in clean[clean.o.notna()].groupby("o"):
        ps = list(g.ParcelID.unique())
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    assert len(got) == len(parent)
    for root, ps in members.items():
        smallest = min(ps)
        for p in ps:
            assert got[p] == (smallest, len(ps))


def test_profile_matches_sql(spark, odd):
    assert_same_rows(table_profile(spark, odd), odd, HOUSING_PROFILE_SQL)


def test_profile_counts_blank_text(spark):
    df = spark.createDataFrame([("a", 1.0), ("  ", -0.0), (None, 0.0), ("", None)], "s string, x double")
    got = {r.column_name: r for r in profile(df).collect()}
    assert (got["s"].null_count, got["s"].distinct_count, got["s"].blank_count) == (1, 3, 2)
    assert (got["x"].null_count, got["x"].distinct_count, got["x"].blank_count) == (1, 2, None)


def _forecast_by_pandas(deaths, horizon, damping):
    rows = deaths[deaths.continent.notna()].copy()
    rows["day"] = rows.date.dt.normalize()
    daily = rows.groupby(["location", "day"]).new_deaths.mean().reset_index()
    out = {}
    for loc, g in daily.groupby("location"):
        last = g.day.max()
        age = (last - g.day).dt.days
        level = g.new_deaths[age < 7].mean()
        before = g.new_deaths[(age >= 7) & (age < 14)].mean()
        trend = 0.0 if pd.isna(level) or pd.isna(before) else (level - before) / 7.0
        base = 0.0 if pd.isna(level) else level
        for h in range(1, horizon + 1):
            damped = (1 - damping ** h) / (1 - damping) * damping
            out[(loc, last + pd.Timedelta(days=h))] = max(base + trend * damped, 0.0)
    return out


def test_building_blocks_run(spark, sf0001):
    names = [n for n in dir(P) if not n.startswith("_") and callable(getattr(P, n))]
    jobs = [getattr(P, n) for n in names if getattr(P, n).__module__ == P.__name__]
    assert len(jobs) >= 40
    for job in jobs:
        df = job(spark, sf0001)
        assert df.count() >= 0


def test_components_of_a_chain_shrink_each_round(spark, monkeypatch):
    # Made-up parcels in one long chain, each sharing an owner with the next.
    chain = [(f"p{i:03}", f"o{j}") for i in range(200) for j in (i, i + 1)]
    left = []

    def counted(df, *parts):
        out = written(df, *parts)
        if parts[-1] == "links":
            left.append(out.count())
        return out

    monkeypatch.setattr(components, "written", counted)
    monkeypatch.setattr(groups, "LARGE", 100)
    e = spark.createDataFrame([*chain, ("q1", "x"), ("q2", "x"), ("r", "y")], "ParcelID string, owner string")
    got = {r.ParcelID: (r.component, r.component_size) for r in connected_components(e, "ParcelID", "owner").collect()}
    assert got == {f"p{i:03}": ("p000", 200) for i in range(200)} | {"q1": ("q1", 2), "q2": ("q1", 2), "r": ("r", 1)}
    assert left[0] == 200 and left[-1] == 0 and sum(left) < 4 * left[0]


def test_median_never_shuffles_a_large_group_by_name(spark, monkeypatch):
    # Made-up values: nearly all rows are in one group.
    df = spark.createDataFrame([("a", float(i)) for i in range(5000)] + [("b", 1.0)], "g string, v double")
    monkeypatch.setattr(groups, "LARGE", 1000)
    sent = []

    def joined(rows, per_group, by, size):
        out = groups.join_groups(rows, per_group, by, size)
        places = out.filter(F.col(by) == "a").select(F.spark_partition_id().alias("p")).distinct().count()
        sent.append(places)
        return out

    monkeypatch.setattr(quantiles, "join_groups", joined)
    got = {r.g: (r["count"], r["median"]) for r in exact_median(df.repartition(4), "g", "v").collect()}
    assert got == {"a": (5000, 2499.5), "b": (1, 1.0)}
    assert sent[0] > 1
