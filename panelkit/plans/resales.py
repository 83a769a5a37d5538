"""How long properties are held, and sales that were probably entered twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import normalize_name
from panelkit.plans.housing import CLEAN_SQL, cleaned_sales

LAST_DAY = dt.date(2019, 12, 31)
#: What identifies a sale.
DETAILS = ["ParcelID", "street", "SalePrice", "SaleDateConverted", "LegalReference"]
#: Two sales that differ in one detail at most agree in all details of one of these.
COMMON_DETAILS = [
    ["SalePrice", "SaleDateConverted", "LegalReference"],
    ["ParcelID", "street", "LegalReference"],
    ["ParcelID", "street", "SalePrice", "SaleDateConverted"],
]


def holding_times(cleaned: DataFrame, as_of: dt.date = LAST_DAY) -> DataFrame:
    """Per land use, the share of properties still held after each length of time.

    ``cleaned`` holds cleaned sales; those after ``as_of`` or without a parcel or date take no
    part.  A property is a parcel and a street, held from one day with a sale to the next.
    The last holding of each is still going on, so it counts among those at risk up to
    ``as_of`` and never as ended (the Kaplan-Meier estimate).
    """
    sales = cleaned.filter(F.col("ParcelID").isNotNull() & (F.col("SaleDateConverted") <= F.lit(as_of)))
    street = F.upper(F.regexp_replace(F.trim("PropertySplitAddress"), " +", " ")).alias("street")
    days = sales.groupBy("ParcelID", street, F.col("SaleDateConverted").alias("day")).agg(F.min(F.struct("UniqueID", "LandUse")).alias("first"))
    following = F.lead("day").over(Window.partitionBy("ParcelID", "street").orderBy("day"))
    holdings = days.select("first.LandUse", "day", following.alias("sold"))
    held = F.datediff(F.coalesce("sold", F.lit(as_of)), "day").alias("held_days")
    lengths = holdings.groupBy("LandUse", held).agg(F.count(F.lit(1)).alias("holdings"), F.count("sold").alias("ended"))
    # From here on there is one row per land use and length, however many sales there are.
    by_length = Window.partitionBy("LandUse").orderBy("held_days")
    at_risk = lengths.withColumn("at_risk", F.sum("holdings").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("share_still_held", stay).filter("ended > 0").select("LandUse", "held_days", "at_risk", "ended", "share_still_held")


def _complete(details: list[str]) -> Column:
    return F.forall(F.array(*[F.col(c).isNotNull() for c in details]), lambda known: known)


def resembling_sales(sales: DataFrame) -> DataFrame:
    """The sales that may agree with another one in four details.

    Only hashes of the common details and ids are compared, so few bytes move per sale.
    Two sales with one hash by chance both stay, which does no harm here.
    """
    hashes = [F.when(_complete(c), F.xxhash64(F.lit(n), *c)) for n, c in enumerate(COMMON_DETAILS)]
    entries = sales.select("UniqueID", F.explode(F.array_compact(F.array(*hashes))).alias("hash"))
    shared = entries.groupBy("hash").count().filter("count > 1")
    return sales.join(entries.join(shared, "hash", "left_semi"), "UniqueID", "left_semi")


def suspected_duplicates(cleaned: DataFrame) -> DataFrame:
    """Sales that agree with a lower-numbered sale in at least four of five details.

    ``cleaned`` holds cleaned sales, from which exact repeats are gone.  Streets are compared
    ignoring case and extra spaces; a missing detail agrees with nothing.  ``original_id`` is
    the lowest sale that this one agrees with itself, ``differs_in`` the detail in which the
    two differ, if any.

    Two sales agree in four details if they are equal once one detail is left out.  So each
    sale is looked up under five keys, each of which only remembers its lowest sale, and
    sales are never compared in pairs.  Most sales resemble no other and are left out before.
    """
    sales = resembling_sales(cleaned.withColumn("street", normalize_name("PropertySplitAddress")).select("UniqueID", *DETAILS))
    keys = []
    for left_out, name in enumerate(DETAILS):
        rest = [c for c in DETAILS if c != name]
        # The left-out detail keeps its field, so that all keys have one type.
        key = F.struct(F.lit(left_out).alias("left_out"), *[F.when(F.lit(c != name), F.col(c)).alias(c) for c in DETAILS])
        keys.append(F.when(_complete(rest), key))
    entries = sales.select("UniqueID", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    shared = entries.groupBy("key").agg(F.min("UniqueID").alias("original_id"), F.max("UniqueID").alias("last")).filter("original_id < last")
    found = entries.join(shared.drop("last"), "key").filter("original_id < UniqueID")
    left_out = F.col("key.left_out")
    lowest = found.groupBy("UniqueID").agg(
        F.min(F.struct("original_id", left_out.alias("detail"))).alias("a"), F.min(F.struct("original_id", (-left_out).alias("minus_detail"))).alias("b")
    )
    # Sales that agree in everything meet under several keys.
    only_once = F.col("a.detail") == -F.col("b.minus_detail")
    name = F.get(F.array(*[F.lit(c) for c in DETAILS]), "a.detail")
    return lowest.select("UniqueID", "a.original_id", F.when(only_once, name).alias("differs_in"))


# -- entry points --------------------------------------------------------------------------

def housing_holding_times(spark: SparkSession, base_dir: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    """How long the properties of each land use are held."""
    return holding_times(cleaned_sales(spark, base_dir), as_of)


def housing_suspected_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales that were probably entered before with one detail typed differently."""
    return suspected_duplicates(cleaned_sales(spark, base_dir))


# -- reference SQL -------------------------------------------------------------------------

HOLDING_TIMES_SQL = f"""
WITH s AS (
  SELECT ParcelID, upper(regexp_replace(trim(PropertySplitAddress), ' +', ' ', 'g')) AS street, SaleDateConverted AS day,
         first(LandUse ORDER BY UniqueID) AS LandUse
  FROM ({CLEAN_SQL}) WHERE ParcelID IS NOT NULL AND SaleDateConverted <= DATE '{LAST_DAY}' GROUP BY ALL
), h AS (
  SELECT LandUse, lead(day) OVER w AS sold, coalesce(lead(day) OVER w, DATE '{LAST_DAY}') - day AS held
  FROM s WINDOW w AS (PARTITION BY ParcelID, street ORDER BY day)
), e AS (
  SELECT LandUse, held, count(*) AS ended,
         (SELECT count(*) FROM h x WHERE x.LandUse IS NOT DISTINCT FROM h.LandUse AND x.held >= h.held) AS at_risk
  FROM h WHERE sold IS NOT NULL GROUP BY LandUse, held
)
SELECT LandUse, CAST(held AS INTEGER) AS held_days, at_risk, ended,
       (SELECT product(1 - x.ended / x.at_risk) FROM e x WHERE x.LandUse IS NOT DISTINCT FROM e.LandUse AND x.held <= e.held) AS share_still_held
FROM e
"""


def _pairs_sql(name: str) -> str:
    rest = " AND ".join(f"a.{c} = b.{c}" for c in DETAILS if c != name)
    return f"""SELECT a.UniqueID, b.UniqueID AS original_id, CASE WHEN a.{name} = b.{name} THEN NULL ELSE '{name}' END AS differs_in
  FROM s a JOIN s b ON {rest} AND b.UniqueID < a.UniqueID"""


SUSPECTED_DUPLICATES_SQL = f"""
WITH s AS (
  SELECT *, nullif(upper(regexp_replace(trim(PropertySplitAddress), ' +', ' ', 'g')), '') AS street FROM ({CLEAN_SQL})
), pairs AS (
  {' UNION '.join(map(_pairs_sql, DETAILS))}
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY UniqueID ORDER BY original_id) = 1
"""
