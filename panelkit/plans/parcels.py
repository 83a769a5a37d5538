"""Property-level views of the sales register: master records and ownership periods.

One parcel can hold a large share of all sales.  Master records come from grouped aggregates
that Spark combines before the shuffle; ownership is followed per street address, which keeps
the units of one condominium parcel apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import normalize_name
from panelkit.plans.housing import CLEAN_SQL, cleaned_sales
from panelkit.sources.catalog import write_snapshot
from panelkit.sources.tables import load_table

LATEST = ["LandUse", "OwnerName", "Acreage", "TotalValue", "YearBuilt", "Bedrooms"]


def standard_address(address: str = "PropertyAddress"):
    """An address in upper case with single spaces and none around commas; null if empty."""
    return F.nullif(F.regexp_replace(F.coalesce(normalize_name(address), F.lit("")), " ?, ?", ","), F.lit(""))


def parcel_master(sales: DataFrame) -> DataFrame:
    """One record per parcel: its address, how far sales agree on it, and its latest facts.

    Rows with one UniqueID count as one sale.  The address is the one that most sales carry,
    ties going to the first in code-point order.  Every fact is the latest one known, so
    facts may come from different sales.
    """
    known = sales.filter("ParcelID is not null").withColumn("address", standard_address())
    distinct = known.groupBy("UniqueID").agg(F.min(F.struct("ParcelID", "address", "SaleDate", *LATEST)).alias("sale")).select("UniqueID", "sale.*")
    # Nulls are skipped, so each maximum is led by the latest sale that has the fact.
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("SaleDate", "UniqueID", c))).alias(c) for c in LATEST]
    per_address = distinct.groupBy("ParcelID", "address").agg(F.count(F.lit(1)).alias("n"), *latest)
    has_address = F.col("address").isNotNull()
    parcels = per_address.groupBy("ParcelID").agg(
        F.sum("n").alias("sale_count"),
        F.coalesce(F.sum(F.when(~has_address, F.col("n"))), F.lit(0)).alias("missing_count"),
        F.count("address").alias("address_count"),
        F.min(F.when(has_address, F.struct((-F.col("n")).alias("minus_n"), "address"))).alias("most"),
        *[F.max(c).alias(c) for c in LATEST],
    )
    agreeing = F.coalesce(-F.col("most.minus_n"), F.lit(0))
    return parcels.select(
        "ParcelID",
        "most.address",
        "sale_count",
        "missing_count",
        "address_count",
        (F.col("sale_count") - F.col("missing_count") - agreeing).alias("conflicting_count"),
        *[F.col(f"{c}.{c}").alias(c) for c in LATEST],
    )


def ownership_history(cleaned: DataFrame) -> DataFrame:
    """Periods of ownership of every property, without gaps or overlaps.

    A property is a parcel and a street.  A sale to the owner it already has, ignoring case
    and spaces, starts no period; nor does one of several sales without an owner's name.
    """
    sales = cleaned.filter("ParcelID is not null").select(
        "ParcelID",
        F.upper(F.regexp_replace(F.trim("PropertySplitAddress"), " +", " ")).alias("street"),
        normalize_name("OwnerName").alias("owner"),
        F.col("SaleDateConverted").alias("owned_from"),
        "UniqueID",
        F.col("SalePrice").alias("purchase_price"),
    )
    in_order = Window.partitionBy("ParcelID", "street").orderBy("owned_from", "UniqueID")
    owner = F.struct("owner")  # never null itself, so only the first sale has none before it
    before = sales.withColumn("before", F.lag(owner).over(in_order))
    changes = before.filter(F.col("before").isNull() | ~F.col("before.owner").eqNullSafe(F.col("owner")))
    return changes.select(
        "ParcelID",
        "street",
        F.row_number().over(in_order).alias("period"),
        "owner",
        "owned_from",
        F.lead("owned_from").over(in_order).alias("owned_until"),
        "purchase_price",
    )


def address_donors(sales: DataFrame) -> DataFrame:
    """Per parcel with sales lacking an address: how many, and which addresses could fill them.

    States in one row a parcel what pairing every such sale with all others spells out.
    """
    parcels = sales.filter("ParcelID is not null").groupBy("ParcelID").agg(
        F.count_if(F.col("PropertyAddress").isNull()).alias("missing_count"),
        F.count("PropertyAddress").alias("donor_count"),
        F.min("PropertyAddress").alias("smallest_donor"),
    )
    return parcels.filter("missing_count > 0")


# -- entry points --------------------------------------------------------------------------

def housing_parcel_master(spark: SparkSession, base_dir: str, table: str = "housing_parcel_master") -> DataFrame:
    """Master records of all parcels, written as ``table``; a rerun replaces its rows."""
    return write_snapshot(spark, parcel_master(load_table(spark, base_dir, "housing")), table)


def housing_ownership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ownership periods of every property in the cleaned sales."""
    return ownership_history(cleaned_sales(spark, base_dir))


def housing_address_donors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels with missing addresses and the addresses that could fill them."""
    return address_donors(load_table(spark, base_dir, "housing"))


# -- reference SQL -------------------------------------------------------------------------

def _latest_sql(column: str) -> str:
    return f"""(SELECT {column} FROM s x WHERE x.ParcelID = p.ParcelID AND {column} IS NOT NULL
               ORDER BY SaleDate DESC, UniqueID DESC LIMIT 1) AS {column}"""


PARCEL_MASTER_SQL = f"""
WITH s AS (
  SELECT * REPLACE (nullif(regexp_replace(upper(regexp_replace(trim(PropertyAddress), ' +', ' ', 'g')), ' ?, ?', ',', 'g'), '') AS PropertyAddress)
  FROM (SELECT *, row_number() OVER (PARTITION BY UniqueID) AS copy FROM housing WHERE ParcelID IS NOT NULL) WHERE copy = 1
), a AS (
  SELECT ParcelID, PropertyAddress AS address, count(*) AS n,
         row_number() OVER (PARTITION BY ParcelID ORDER BY count(*) DESC, PropertyAddress) AS place
  FROM s WHERE PropertyAddress IS NOT NULL GROUP BY ParcelID, PropertyAddress
), p AS (
  SELECT ParcelID, count(*) AS sale_count, count(*) - count(PropertyAddress) AS missing_count,
         count(DISTINCT PropertyAddress) AS address_count
  FROM s GROUP BY ParcelID
)
SELECT p.ParcelID, a.address, sale_count, missing_count, address_count,
       sale_count - missing_count - coalesce(a.n, 0) AS conflicting_count, {', '.join(map(_latest_sql, LATEST))}
FROM p LEFT JOIN a ON a.ParcelID = p.ParcelID AND a.place = 1
"""

OWNERSHIP_HISTORY_SQL = f"""
WITH s AS (
  SELECT ParcelID, upper(regexp_replace(trim(PropertySplitAddress), ' +', ' ', 'g')) AS street,
         nullif(upper(regexp_replace(trim(OwnerName), ' +', ' ', 'g')), '') AS owner, SaleDateConverted AS day, UniqueID, SalePrice
  FROM ({CLEAN_SQL}) WHERE ParcelID IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY ParcelID, street ORDER BY day, UniqueID) AS place FROM s
), c AS (
  SELECT n.* FROM n LEFT JOIN n b ON n.ParcelID = b.ParcelID AND n.street IS NOT DISTINCT FROM b.street AND b.place = n.place - 1
  WHERE n.place = 1 OR n.owner IS DISTINCT FROM b.owner
)
SELECT ParcelID, street, CAST(row_number() OVER w AS INTEGER) AS period, owner, day AS owned_from,
       lead(day) OVER w AS owned_until, SalePrice AS purchase_price
FROM c WINDOW w AS (PARTITION BY ParcelID, street ORDER BY place)
"""

ADDRESS_DONORS_SQL = """
SELECT ParcelID, count(*) - count(PropertyAddress) AS missing_count, count(PropertyAddress) AS donor_count,
       min(PropertyAddress) AS smallest_donor
FROM housing WHERE ParcelID IS NOT NULL GROUP BY ParcelID HAVING count(*) > count(PropertyAddress)
"""
