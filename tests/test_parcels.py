"""Parcel master records, ownership periods and address donors."""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit.plans import parcels as P
from panelkit.sources.tables import HOUSING
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [(P.housing_parcel_master, P.PARCEL_MASTER_SQL), (P.housing_ownership_history, P.OWNERSHIP_HISTORY_SQL), (P.housing_address_donors, P.ADDRESS_DONORS_SQL)],
    ids=["master", "ownership", "donors"],
)
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_master_takes_each_fact_from_the_latest_sale_that_has_it(spark):
    def sale(unique_id, day, address, **facts):
        known = {"UniqueID": unique_id, "ParcelID": "p", "PropertyAddress": address, "SaleDate": dt.datetime(2020, 1, day)} | facts
        return tuple(known.get(name) for name in HOUSING.names)

    rows = [
        sale(1, 1, " 1  Elm st ,Oak", OwnerName="A", Bedrooms=3, Acreage=0.5),
        sale(2, 2, "2 ELM ST, OAK", OwnerName="B", Bedrooms=4),
        sale(3, 2, None, OwnerName="C"),
        sale(4, 3, "1 elm st, oak"),
        sale(5, 4, " , "),
        sale(6, 4, "  "),
    ]
    master = P.parcel_master(spark.createDataFrame([*rows, rows[1], rows[1]], HOUSING)).first().asDict()
    assert {k: v for k, v in master.items() if v is not None} == {
        "ParcelID": "p", "address": "1 ELM ST,OAK", "sale_count": 6, "missing_count": 2, "address_count": 3,
        "conflicting_count": 2, "OwnerName": "C", "Acreage": 0.5, "Bedrooms": 4,
    }


def test_periods_leave_no_gap(spark):
    def day(n):
        return dt.date(2020, 1, n)

    columns = "ParcelID string, PropertySplitAddress string, OwnerName string, SaleDateConverted date, UniqueID long, SalePrice double"
    rows = [
        ("p", "1 Elm", "Ann", day(1), 1, 10.0), ("p", " 1  ELM", "ANN ", day(2), 2, 20.0), ("p", "1 elm", None, day(3), 3, 30.0),
        ("p", "1 elm", " ", day(4), 4, 40.0), ("p", "1 elm", "ann", day(4), 5, 50.0), ("p", None, None, day(9), 6, 60.0), ("p", None, "Bo", day(9), 7, 70.0),
    ]
    found = P.ownership_history(spark.createDataFrame(rows, columns)).orderBy("street", "period")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (None, 1, None, day(9), day(9), 60.0), (None, 2, "BO", day(9), None, 70.0),
        ("1 ELM", 1, "ANN", day(1), day(3), 10.0), ("1 ELM", 2, None, day(3), day(4), 30.0), ("1 ELM", 3, "ANN", day(4), None, 50.0),
    ]
