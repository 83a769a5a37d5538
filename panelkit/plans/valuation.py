"""Valuing property sales: comparable sales, and shares of a deed's total price.

Comparables are found per day instead of per sale.  All sales of one city, land use and day
have the same ones: the latest sales of earlier days.  So each day first keeps its own latest
few, and a window over days, whose number the calendar bounds, gathers them for the days
after.  However many sales a city has, no task holds more of them than a few a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import city_key
from panelkit.plans.housing import CLEAN_SQL, REMOVE_DUPLICATES_SQL, cleaned_sales, deduplicated_sales

MARKET = ["city", "LandUse"]


def _median(prices: Column) -> Column:
    """Median of a short array, the mean of the middle two if their number is even; null if empty."""
    ordered, n = F.array_sort(prices), F.size(prices)
    low = F.try_element_at(ordered, F.floor((n + 1) / 2).cast("int"))
    high = F.try_element_at(ordered, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (low + high) / 2)


def comparable_sales(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Each sale's price beside the median of the ``k`` latest comparable sales before it.

    ``cleaned`` holds cleaned sales.  Only those with a price above 0, a date, a land use and
    a city take part.  Comparables share the city, ignoring case, and the land use, and were
    sold on an earlier day; of one day's sales the higher UniqueID is the later one.  Sales
    without comparables have a null ``comparable_price``.
    """
    sales = cleaned.withColumn("city", city_key("PropertySplitCity")).filter(
        "SalePrice > 0 and SaleDateConverted is not null and LandUse is not null and city is not null"
    )
    sales = sales.select("UniqueID", "SalePrice", "SaleDateConverted", *MARKET)
    latest = Window.partitionBy(*MARKET, "SaleDateConverted").orderBy(F.desc("UniqueID"))
    kept = sales.withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= k)
    days = kept.groupBy(*MARKET, "SaleDateConverted").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "SalePrice"))), lambda sale: sale["SalePrice"]).alias("prices")
    )
    # Latest day first; every day has a sale, so k days before this one hold k sales.
    before = Window.partitionBy(*MARKET).orderBy(F.desc("SaleDateConverted")).rowsBetween(1, k)
    days = days.select(*MARKET, "SaleDateConverted", F.slice(F.flatten(F.collect_list("prices").over(before)), 1, k).alias("comparables"))
    found = sales.join(days, [*MARKET, "SaleDateConverted"]).withColumn("comparable_price", _median(F.col("comparables")))
    return found.select(
        "UniqueID",
        "SalePrice",
        F.size("comparables").alias("comparable_count"),
        "comparable_price",
        (F.col("SalePrice") / F.col("comparable_price")).alias("price_ratio"),
    )


def deed_price_allocation(deduped: DataFrame) -> DataFrame:
    """The price of every deed divided over its parcels, to the cent.

    Shares follow the parcels' assessed values if all of them have one above 0, else they are
    equal.  Every share is rounded down to a whole cent; the cents left over go, one each, to
    the parcels that lost most by it, then to the smaller ParcelID.  So the shares of a deed
    always sum to its price, negative prices included.  Amounts are compared as whole cents
    in exact decimals, never as floats.
    """
    sales = deduped.filter("ParcelID is not null")
    assessed = sales.groupBy("ParcelID").agg(F.max("TotalValue").cast("decimal(18,2)").alias("assessed_value"))
    parcels = sales.select("LegalReference", "ParcelID").distinct().join(assessed, "ParcelID")
    deeds = sales.groupBy("LegalReference").agg(F.max("SalePrice").cast("decimal(18,2)").alias("deed_price"))
    has_value = F.coalesce(F.col("assessed_value") > 0, F.lit(False))
    by_value = parcels.groupBy("LegalReference").agg(F.min(has_value).alias("by_value"))
    weight = F.when(F.col("by_value"), F.col("assessed_value") * 100).otherwise(1).cast("decimal(18,0)")
    weighed = parcels.join(deeds.join(by_value, "LegalReference"), "LegalReference").withColumn("weight", weight)
    deed = Window.partitionBy("LegalReference")
    weighed = weighed.withColumns({"total": F.sum("weight").over(deed), "product": (F.col("deed_price") * 100).cast("decimal(18,0)") * F.col("weight")})
    shares = weighed.withColumn("lost", F.pmod("product", "total")).withColumn("cents", F.expr("(product - lost) div total"))
    left_over = (F.col("deed_price") * 100).cast("long") - F.sum("cents").over(deed)
    place = F.row_number().over(deed.orderBy(F.desc("lost"), "ParcelID"))
    shares = shares.withColumns({"left_over": left_over, "place": place})
    cents = F.col("cents") + (F.col("place") <= F.col("left_over")).cast("long")
    return shares.select(
        "LegalReference", "ParcelID", "deed_price", "assessed_value", (cents.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(18,2)").alias("allocated_price")
    )


# -- entry points --------------------------------------------------------------------------

def housing_comparable_sales(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Every cleaned sale valued by the latest comparable sales before it."""
    return comparable_sales(cleaned_sales(spark, base_dir), k)


def housing_deed_price_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deed's price divided over the parcels it covers."""
    return deed_price_allocation(deduplicated_sales(spark, base_dir))


# -- reference SQL -------------------------------------------------------------------------

COMPARABLE_SALES_SQL = f"""
WITH s AS (
  SELECT UniqueID, SalePrice, SaleDateConverted AS day, LandUse, upper(trim(PropertySplitCity)) AS city
  FROM ({CLEAN_SQL})
  WHERE SalePrice > 0 AND SaleDateConverted IS NOT NULL AND LandUse IS NOT NULL AND trim(PropertySplitCity) <> ''
), pairs AS (
  SELECT a.UniqueID, b.SalePrice, row_number() OVER (PARTITION BY a.UniqueID ORDER BY b.day DESC, b.UniqueID DESC) AS place
  FROM s a JOIN s b ON a.city = b.city AND a.LandUse = b.LandUse AND b.day < a.day
), medians AS (
  SELECT UniqueID, count(*) AS n, median(SalePrice) AS price FROM pairs WHERE place <= 5 GROUP BY UniqueID
)
SELECT s.UniqueID, s.SalePrice, CAST(coalesce(n, 0) AS INTEGER) AS comparable_count, price AS comparable_price,
       s.SalePrice / price AS price_ratio
FROM s LEFT JOIN medians USING (UniqueID)
"""

DEED_PRICE_ALLOCATION_SQL = f"""
WITH s AS (SELECT * FROM ({REMOVE_DUPLICATES_SQL}) WHERE ParcelID IS NOT NULL),
v AS (SELECT ParcelID, CAST(max(TotalValue) AS DECIMAL(18,2)) AS assessed_value FROM s GROUP BY ParcelID),
d AS (SELECT LegalReference, CAST(max(SalePrice) AS DECIMAL(18,2)) AS deed_price FROM s GROUP BY LegalReference),
p AS (
  SELECT *, bool_and(coalesce(assessed_value > 0, false)) OVER (PARTITION BY LegalReference) AS by_value
  FROM (SELECT DISTINCT LegalReference, ParcelID FROM s) JOIN v USING (ParcelID) JOIN d USING (LegalReference)
), w AS (
  SELECT *, CAST(deed_price * 100 AS HUGEINT) AS price, CAST(CASE WHEN by_value THEN assessed_value * 100 ELSE 1 END AS HUGEINT) AS weight
  FROM p
), t AS (
  SELECT *, CAST(sum(weight) OVER (PARTITION BY LegalReference) AS HUGEINT) AS total FROM w
), r AS (
  SELECT *, ((price * weight) % total + total) % total AS lost FROM t
), f AS (
  SELECT *, (price * weight - lost) // total AS cents FROM r
)
SELECT LegalReference, ParcelID, deed_price, assessed_value,
       CAST((cents + CASE WHEN row_number() OVER (PARTITION BY LegalReference ORDER BY lost DESC, ParcelID)
                               <= price - sum(cents) OVER (PARTITION BY LegalReference) THEN 1 ELSE 0 END) / 100.0
            AS DECIMAL(18,2)) AS allocated_price
FROM f
"""
