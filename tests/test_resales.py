"""Holding times and suspected duplicates against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelkit.plans import resales as R
from tests.compare import assert_same_rows

SALES = "UniqueID long, ParcelID string, PropertySplitAddress string, SalePrice double, SaleDateConverted date, LegalReference string, LandUse string"


@pytest.mark.parametrize(
    "job,sql",
    [(R.housing_holding_times, R.HOLDING_TIMES_SQL), (R.housing_suspected_duplicates, R.SUSPECTED_DUPLICATES_SQL)],
    ids=["holding times", "duplicates"],
)
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_suspects_match_all_pairs(spark):
    rng = random.Random(5)
    day = dt.date(2020, 1, 1)
    rows = []
    for i in rng.sample(range(10_000), 400):  # few values, so that sales agree in any four details
        street = rng.choice(["1 Elm", " 1  ELM ", "2 Elm", "", None])
        rows.append((i, rng.choice(["p", "p", "p", "q", None]), street, rng.choice([1.0, 2.0, 3.0]), day + dt.timedelta(rng.randrange(4)), f"d{rng.randrange(6)}", "A"))

    def details(r):
        return (r[1], " ".join((r[2] or "").upper().split()) or None, *r[3:6])

    expected = []
    for r in rows:
        for other in sorted(rows):
            differing = [n for n, a, b in zip(R.DETAILS, details(r), details(other), strict=True) if a is None or a != b]
            if other[0] < r[0] and len(differing) <= 1:
                expected.append((r[0], other[0], *(differing or [None])))
                break
    assert len(expected) > 100 and {e[2] for e in expected} == {None, *R.DETAILS}
    assert sorted(map(tuple, R.suspected_duplicates(spark.createDataFrame(rows, SALES)).collect())) == sorted(expected)
    assert R.suspected_duplicates(spark.createDataFrame([], SALES)).count() == 0


def test_odd_sales_keep_their_matches(spark):
    day = dt.date(2020, 1, 1)
    rows = [  # ids missing or given twice, missing details, a negative zero
        (1, "p", "1 Elm", 0.0, day, "d", "A"), (2, "p", "1 elm ", -0.0, day, "e", "A"), (2, "p", "1 Elm", 0.0, day, "d", "A"),
        (None, "p", "1 Elm", 0.0, day, "d", "A"), (3, None, "1 Elm", 0.0, day, "d", "A"), (4, None, None, 0.0, day, "d", "A"),
        (5, "q", "2 Elm", None, day, "f", "A"), (6, "q", "2 Elm", 7.0, day, "f", "A"), (7, "q", "2 Elm", 7.0, None, "f", "A"),
        (8, "r", "3 Elm", float("nan"), day, "g", "A"), (9, "r", "3 Elm", float("nan"), day, None, "A"),
    ]
    found = R.suspected_duplicates(spark.createDataFrame(rows, SALES))
    assert sorted(map(tuple, found.collect())) == [(2, 1, None), (3, 1, "ParcelID"), (6, 5, "SalePrice"), (7, 6, "SaleDateConverted"), (9, 8, "LegalReference")]


def test_only_resembling_sales_are_compared(spark):
    for differing in R.DETAILS:
        assert any(differing not in common for common in R.COMMON_DETAILS)
    day = dt.date(2020, 1, 1)
    rows = [(n, f"p{n}", f"{n} Elm", 1.0, day, f"d{n}", "A") for n in range(50)]
    rows += [(n, "p", "1 Oak", 2.0, day, f"e{n}", "A") for n in (60, 61)]
    sales = spark.createDataFrame(rows, SALES).withColumnRenamed("PropertySplitAddress", "street")
    assert sorted(r.UniqueID for r in R.resembling_sales(sales).collect()) == [60, 61]


def test_unsold_properties_count_as_held(spark):
    def sale(unique_id, parcel, day, use="A"):
        return (unique_id, parcel, "1 Elm", 1.0, dt.date(2020, 1, day), "d", use)

    rows = [
        sale(1, "p", 1), sale(2, "p", 1, "B"), sale(3, "p", 11), sale(4, "q", 1), sale(5, "q", 6),
        sale(6, "r", 3), sale(7, None, 1), sale(8, "r", 30),
    ]
    found = R.holding_times(spark.createDataFrame(rows, SALES), dt.date(2020, 1, 20))
    # Ended: 10 and 5 days.  Still held on the 20th: 9, 14 and 17 days.
    assert [tuple(r) for r in found.orderBy("held_days").collect()] == [("A", 5, 5, 1, 0.8), ("A", 10, 3, 1, pytest.approx(0.8 * 2 / 3))]
