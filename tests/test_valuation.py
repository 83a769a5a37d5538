"""Comparable sales and deed shares against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest

from panelkit.plans import valuation as V
from tests.compare import assert_same_rows

SALES = "UniqueID long, SalePrice double, SaleDateConverted date, LandUse string, PropertySplitCity string"


@pytest.mark.parametrize(
    "job,sql",
    [(V.housing_comparable_sales, V.COMPARABLE_SALES_SQL), (V.housing_deed_price_allocation, V.DEED_PRICE_ALLOCATION_SQL)],
    ids=["comparables", "deeds"],
)
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("k", [1, 4, 5])
def test_comparables_match_brute_force(spark, k):
    rng = random.Random(1)
    rows = []
    for i in rng.sample(range(1000), 300):  # one city holds most sales, often several on one day
        city = rng.choice([" Oak", "OAK ", "oak", "oak", "elm", None, " "])
        day = dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(40))
        rows.append((i, float(rng.choice([0, 90, 100, 250, 400])), rng.choice([day] * 9 + [None]), rng.choice(["A", "A", "B", None]), city))
    expected = []
    valid = [r for r in rows if r[1] > 0 and r[2] and r[3] and (r[4] or "").strip()]
    for i, price, day, use, city in valid:
        same = [r for r in valid if r[3] == use and r[4].strip().upper() == city.strip().upper() and r[2] < day]
        prices = [r[1] for r in sorted(same, key=lambda r: (r[2], r[0]))[-k:]]
        value = median(prices) if prices else None
        expected.append((i, price, len(prices), value, price / value if value else None))
    found = V.comparable_sales(spark.createDataFrame(rows, SALES), k)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert V.comparable_sales(spark.createDataFrame([], SALES), k).count() == 0


def test_windows_see_days_and_not_sales(spark):
    # 20,000 sales of one city on 10 days: the window over days gets 10 rows.
    sales = spark.range(20_000).selectExpr(
        "id as UniqueID", "double(id + 1) as SalePrice", "date_add(date'2020-01-01', int(id % 10)) as SaleDateConverted", "'A' as LandUse", "'X' as PropertySplitCity"
    )
    found = V.comparable_sales(sales)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan  # a day's sales are thinned out before they are shuffled
    assert {(r[0], r[1]) for r in found.groupBy("comparable_price").count().collect()} == {(None, 2000)} | {(19_971.0 + day, 2000) for day in range(9)}


def test_shares_sum_to_the_price(spark):
    rng = random.Random(2)
    rows = []
    for deed in range(60):
        price = rng.choice([100.0, 0.01, 0.0, -10.0, 1e9 + 0.07, 33.335])
        for parcel in rng.sample(range(40), rng.randrange(1, 8)):
            rows.append((f"d{deed}", f"p{parcel}", price, rng.choice([None, 0.0, 3.0, 1e8 / 3, 7.77]) if deed % 2 else 2.5 * (parcel % 4 + 1)))
    found = V.deed_price_allocation(spark.createDataFrame([*rows, ("d0", None, 1.0, 1.0)], "LegalReference string, ParcelID string, SalePrice double, TotalValue double"))
    deeds = {}
    for r in found.collect():
        deeds.setdefault(r["LegalReference"], []).append(r)
    assert len(deeds) == 60
    for parcels in deeds.values():
        price = parcels[0]["deed_price"]
        assert sum(p["allocated_price"] for p in parcels) == price
        values = [p["assessed_value"] for p in parcels]
        weights = [Fraction(v) for v in values] if all(v and v > 0 for v in values) else [Fraction(1)] * len(values)
        exact = [Fraction(price) * w / sum(weights) for w in weights]
        assert all(abs(Fraction(p["allocated_price"]) - share) < Fraction(Decimal("0.01")) for p, share in zip(parcels, exact))
