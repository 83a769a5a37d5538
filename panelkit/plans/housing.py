"""Cleaning and analysis of the property sales register (``housing``).

The cleaning steps mirror a hand-run data-cleaning script, re-expressed as lazy
DataFrame transforms that are chained into one plan and written once:

1. ``standardize_date``       - SaleDateConverted, the calendar date of SaleDate;
2. ``fill_address``           - a missing PropertyAddress taken from another sale of
                                the same parcel (the smallest such address);
3. ``split_property_address`` - street and city at the first comma;
4. ``split_owner_address``    - street, city, state counted from the right after
                                turning commas into dots (identifier-part semantics);
5. ``recode_vacant``          - Y/N become Yes/No, ignoring case and trailing spaces;
6. ``remove_duplicates``      - one row per (ParcelID, PropertyAddress, SalePrice,
                                SaleDate, LegalReference), the lowest UniqueID;
7. drop OwnerAddress, PropertyAddress, TaxDistrict and SaleDate.

Skew: one condominium parcel and one city can hold a large share of all sales.  The
fill joins only the address-less rows to a partially aggregated donor table; the
deduplication collapses exact copies map-side; city/owner statistics are grouped
aggregates or mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import (
    after_first,
    before_first,
    city_key,
    normalize_name,
    part_from_right,
    ratio,
    recode_flag,
)
from panelkit.operators.components import connected_components
from panelkit.operators.dedup import keep_first, number_repeats
from panelkit.operators.fill import fill_from_group
from panelkit.operators.ordered import previous_in_group
from panelkit.operators.quantiles import exact_median
from panelkit.sources import load_table
from panelkit.sources.catalog import write_snapshot

DUPLICATE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
DROPPED = ["OwnerAddress", "PropertyAddress", "TaxDistrict", "SaleDate"]


def _housing(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "housing")


# -- cleaning steps ----------------------------------------------------------------------

def inspect(h: DataFrame) -> DataFrame:
    """Every row ordered by ParcelID (null first), for reviewing a parcel's sales.

    UniqueID breaks ties: a global sort range-partitions on the whole sort key, so a
    parcel holding a large share of the sales is spread over several tasks instead of
    landing in one."""
    return h.orderBy(F.asc_nulls_first("ParcelID"), F.asc_nulls_first("UniqueID"))


def standardize_date(h: DataFrame) -> DataFrame:
    """Add SaleDateConverted: SaleDate without its time of day."""
    return h.withColumn("SaleDateConverted", F.to_date("SaleDate"))


def missing_address(h: DataFrame) -> DataFrame:
    """Sales whose PropertyAddress is null (empty text is not missing)."""
    return h.filter(F.col("PropertyAddress").isNull())


def fill_candidates(h: DataFrame) -> DataFrame:
    """Each address-less sale paired with every other sale of its parcel.

    The output is inherently (missing rows x parcel rows) per parcel; it is a
    diagnostic.  Only address-less rows form the probe side, and adaptive execution
    splits a skewed parcel's join partition across tasks.  The final sort also orders
    by both sales' UniqueIDs, so its range partitioning can split a large parcel.
    """
    a = h.filter(F.col("PropertyAddress").isNull() & F.col("ParcelID").isNotNull()).select(
        F.col("ParcelID"), F.col("PropertyAddress"), F.col("UniqueID").alias("_aid")
    )
    b = h.filter(F.col("ParcelID").isNotNull()).select(
        F.col("ParcelID").alias("DonorParcelID"),
        F.col("PropertyAddress").alias("DonorAddress"),
        F.col("UniqueID").alias("_bid"),
    )
    pairs = a.join(
        b, (a["ParcelID"] == b["DonorParcelID"]) & (a["_aid"] != b["_bid"]), "inner"
    )
    return pairs.orderBy("ParcelID", "_aid", "_bid").select(
        "ParcelID",
        "PropertyAddress",
        "DonorParcelID",
        "DonorAddress",
        F.coalesce("PropertyAddress", "DonorAddress").alias("FilledAddress"),
    )


def fill_address(h: DataFrame) -> DataFrame:
    """Fill a null PropertyAddress from another sale of the same parcel."""
    return fill_from_group(h, "PropertyAddress", "ParcelID")


def split_property_address(h: DataFrame) -> DataFrame:
    """PropertySplitAddress / PropertySplitCity: text before / after the first comma."""
    return h.withColumns(
        {
            "PropertySplitAddress": before_first("PropertyAddress", ","),
            "PropertySplitCity": after_first("PropertyAddress", ","),
        }
    )


def split_owner_address(h: DataFrame) -> DataFrame:
    """OwnerSplitAddress / City / State: parts 3, 2, 1 from the right after commas
    become dots; more than four parts, or a missing or empty part, give null."""
    dotted = F.replace(F.col("OwnerAddress"), F.lit(","), F.lit("."))
    return h.withColumns(
        {
            "OwnerSplitAddress": part_from_right(dotted, 3),
            "OwnerSplitCity": part_from_right(dotted, 2),
            "OwnerSplitState": part_from_right(dotted, 1),
        }
    )


def vacant_counts(h: DataFrame) -> DataFrame:
    """Rows per stored SoldAsVacant value, rarest first; the null value counts 0."""
    return (
        h.groupBy("SoldAsVacant")
        .agg(F.count("SoldAsVacant").alias("ResponseCount"))
        .orderBy("ResponseCount")
    )


def recode_vacant(h: DataFrame) -> DataFrame:
    """SoldAsVacant: 'Y' -> 'Yes', 'N' -> 'No' ignoring case and trailing spaces."""
    return h.withColumn("SoldAsVacant", recode_flag("SoldAsVacant", {"Y": "Yes", "N": "No"}))


def find_duplicates(h: DataFrame) -> DataFrame:
    """Sales repeating a lower-numbered sale on the duplicate key, with row_num,
    ordered by PropertyAddress (null first); parcel, UniqueID and number break ties so
    the sort can split an address shared by many sales."""
    return number_repeats(h, DUPLICATE_KEY, "UniqueID").orderBy(
        F.asc_nulls_first("PropertyAddress"),
        F.asc_nulls_first("ParcelID"),
        F.asc_nulls_first("UniqueID"),
        "row_num",
    )


def remove_duplicates(h: DataFrame) -> DataFrame:
    """One sale per duplicate key: the lowest UniqueID; one copy of exact repeats."""
    return keep_first(h, DUPLICATE_KEY, "UniqueID")


def clean(h: DataFrame) -> DataFrame:
    """The whole cleaning chain (see module docstring), as one lazy plan."""
    return (
        h.transform(standardize_date)
        .transform(fill_address)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(recode_vacant)
        .transform(remove_duplicates)
        .drop(*DROPPED)
    )


# -- analyses over cleaned sales -----------------------------------------------------------

def _with_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", city_key("PropertySplitCity")).filter(F.col("city").isNotNull())


def price_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate sale-price quartiles per city (mergeable sketch per city)."""
    q = F.percentile_approx("SalePrice", [0.25, 0.5, 0.75], accuracy)
    return (
        _with_city(cleaned)
        .groupBy("city")
        .agg(F.count("SalePrice").alias("sale_count"), q.alias("_q"))
        .select(
            "city", "sale_count",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        )
    )


def distinct_owners_approx(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct owners per city (HyperLogLog++), exact sale counts."""
    rows = _with_city(cleaned).withColumn("_owner", F.coalesce(normalize_name("OwnerName"), F.lit(""))).filter(
        F.col("OwnerName").isNotNull()
    )
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.approx_count_distinct("_owner", rsd).alias("distinct_owners"),
    )


def vacant_share_by_city(cleaned: DataFrame) -> DataFrame:
    """Share of Yes among Yes/No vacancy flags per city."""
    flag = F.upper(F.trim("SoldAsVacant"))
    rows = _with_city(cleaned)
    agg = rows.groupBy("city").agg(
        F.count_if(flag.isin("YES", "NO")).alias("sales"),
        F.count_if(flag == "YES").alias("vacant_sales"),
    )
    return agg.withColumn("vacant_share", ratio("vacant_sales", "sales"))


def monthly_volume(cleaned: DataFrame) -> DataFrame:
    """Sales count, total and average price per calendar month."""
    return (
        cleaned.filter(F.col("SaleDateConverted").isNotNull())
        .groupBy(F.trunc("SaleDateConverted", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("SalePrice").alias("total_price"),
            F.avg("SalePrice").alias("avg_price"),
        )
    )


def price_by_city_year(cleaned: DataFrame) -> DataFrame:
    """Sales count, average and highest price per city and year."""
    rows = _with_city(cleaned).filter(F.col("SaleDateConverted").isNotNull())
    return rows.groupBy("city", F.year("SaleDateConverted").alias("year")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.avg("SalePrice").alias("avg_price"),
        F.max("SalePrice").alias("max_price"),
    )


def owner_holdings(cleaned: DataFrame) -> DataFrame:
    """Owners (normalised names) holding at least two different parcels."""
    rows = cleaned.withColumn("owner", normalize_name("OwnerName")).filter(F.col("owner").isNotNull())
    return (
        rows.groupBy("owner")
        .agg(
            F.count_distinct("ParcelID").alias("parcel_count"),
            F.count(F.lit(1)).alias("sale_count"),
        )
        .filter(F.col("parcel_count") >= 2)
        .orderBy(F.desc("parcel_count"))
    )


def owner_groups(cleaned: DataFrame) -> DataFrame:
    """Parcels connected through shared owners, followed transitively."""
    memberships = cleaned.select("ParcelID", normalize_name("OwnerName").alias("owner"))
    comps = connected_components(memberships, "ParcelID", "owner")
    return comps.select(
        "ParcelID", F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def owner_state_counts(cleaned: DataFrame) -> DataFrame:
    """Sales and parcels per owner state (trimmed, upper-cased; empty is null)."""
    return (
        cleaned.withColumn("state", city_key("OwnerSplitState"))
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.count_distinct("ParcelID").alias("parcel_count"),
        )
        .orderBy(F.desc("sale_count"))
    )


# -- analyses over raw or deduplicated sales -------------------------------------------------

def city_variants(h: DataFrame) -> DataFrame:
    """Each exact spelling of a split city with its normalised form and row count."""
    split = split_property_address(h).filter(F.col("PropertySplitCity").isNotNull())
    counts = split.groupBy(F.col("PropertySplitCity").alias("variant")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.select(
        F.upper(F.regexp_replace(F.trim("variant"), " +", " ")).alias("normalized_city"),
        "variant",
        "row_count",
    )


def address_conflicts(h: DataFrame) -> DataFrame:
    """Parcels whose sales carry two or more different property addresses."""
    pairs = (
        h.filter(F.col("ParcelID").isNotNull() & F.col("PropertyAddress").isNotNull())
        .select("ParcelID", "PropertyAddress")
        .distinct()
    )
    return (
        pairs.groupBy("ParcelID")
        .agg(
            F.count(F.lit(1)).alias("address_count"),
            F.sort_array(F.collect_list("PropertyAddress")).alias("addresses"),
        )
        .filter(F.col("address_count") >= 2)
    )


def bulk_deeds(deduped: DataFrame) -> DataFrame:
    """Deed references covering sales of two or more parcels."""
    return (
        deduped.filter(F.col("LegalReference").isNotNull())
        .groupBy("LegalReference")
        .agg(
            F.count_distinct("ParcelID").alias("parcel_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("SaleDate").alias("first_sale_date"),
            F.max("SalePrice").alias("max_price"),
        )
        .filter(F.col("parcel_count") >= 2)
    )


def repeat_sales(deduped: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each sale paired with its parcel's previous sale (by SaleDate, then UniqueID);
    ``carry`` names columns of the later sale to keep, placed first."""
    rows = deduped.filter(F.col("ParcelID").isNotNull()).select(
        *carry, "ParcelID", "UniqueID", "SaleDate", "SalePrice"
    )
    prev = previous_in_group(
        rows, "ParcelID", ["SaleDate", "UniqueID"], ["SalePrice"], F.to_date("SaleDate")
    )
    return prev.filter(F.col("previous_UniqueID").isNotNull()).select(
        *carry,
        "ParcelID",
        F.col("previous_UniqueID").alias("previous_unique_id"),
        F.col("UniqueID").alias("unique_id"),
        F.col("previous_SaleDate").alias("previous_sale_date"),
        F.col("SaleDate").alias("sale_date"),
        F.col("previous_SalePrice").alias("previous_price"),
        F.col("SalePrice").alias("price"),
        ratio("SalePrice", "previous_SalePrice").alias("price_ratio"),
    )


def assessment_ratio(deduped: DataFrame) -> DataFrame:
    """Exact median of SalePrice / TotalValue per tax district."""
    rows = deduped.filter(
        F.col("TaxDistrict").isNotNull() & (F.col("SalePrice") > 0) & (F.col("TotalValue") > 0)
    ).select("TaxDistrict", (F.col("SalePrice") / F.col("TotalValue")).alias("ratio"))
    return exact_median(rows, "TaxDistrict", "ratio", "ratio_count", "median_ratio")


# -- entry points ----------------------------------------------------------------------------

def housing_inspect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales table ordered by parcel."""
    return inspect(_housing(spark, base_dir))


def housing_standardize_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with the calendar date of each sale added."""
    return standardize_date(_housing(spark, base_dir))


def housing_missing_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lacking a property address."""
    return missing_address(_housing(spark, base_dir))


def housing_fill_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address-less sales paired with the other sales of their parcel."""
    return fill_candidates(_housing(spark, base_dir))


def housing_fill_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with missing addresses filled from their parcel."""
    return fill_address(_housing(spark, base_dir))


def housing_split_property_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with the property address split into street and city."""
    return split_property_address(_housing(spark, base_dir))


def housing_split_owner_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with the owner address split into street, city and state."""
    return split_owner_address(_housing(spark, base_dir))


def housing_vacant_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each stored sold-as-vacant value."""
    return vacant_counts(_housing(spark, base_dir))


def housing_recode_vacant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with the sold-as-vacant flag recoded to Yes/No."""
    return recode_vacant(_housing(spark, base_dir))


def housing_vacant_counts_recoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of sold-as-vacant values after recoding."""
    return vacant_counts(recode_vacant(_housing(spark, base_dir)))


def housing_find_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated sales (after the address fill) with their number in the group."""
    return find_duplicates(fill_address(_housing(spark, base_dir)))


def housing_remove_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with repeats removed (after the address fill)."""
    return remove_duplicates(fill_address(_housing(spark, base_dir)))


def cleaned_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned sales as a lazy plan (not written)."""
    return clean(_housing(spark, base_dir))


def deduplicated_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled and deduplicated sales as a lazy plan."""
    return remove_duplicates(fill_address(_housing(spark, base_dir)))


def housing_clean(spark: SparkSession, base_dir: str, table: str = "housing_clean") -> DataFrame:
    """Clean the sales end to end and write the result as a new snapshot of ``table``;
    returns the written rows."""
    return write_snapshot(spark, cleaned_sales(spark, base_dir), table)


def housing_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate sale-price quartiles per city."""
    return price_quantiles(cleaned_sales(spark, base_dir))


def housing_distinct_owners_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct owners per city."""
    return distinct_owners_approx(cleaned_sales(spark, base_dir))


def housing_vacant_share_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of vacant-land sales per city."""
    return vacant_share_by_city(cleaned_sales(spark, base_dir))


def housing_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales volume per month."""
    return monthly_volume(cleaned_sales(spark, base_dir))


def housing_price_by_city_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price statistics per city and year."""
    return price_by_city_year(cleaned_sales(spark, base_dir))


def housing_owner_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners ranked by parcels held."""
    return owner_holdings(cleaned_sales(spark, base_dir))


def housing_owner_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels grouped into holdings linked by shared owners."""
    return owner_groups(cleaned_sales(spark, base_dir))


def housing_owner_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and parcels per owner state."""
    return owner_state_counts(cleaned_sales(spark, base_dir))


def housing_city_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of each city in split property addresses."""
    return city_variants(_housing(spark, base_dir))


def housing_address_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels with more than one distinct property address."""
    return address_conflicts(_housing(spark, base_dir))


def housing_bulk_deeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deeds covering several parcels."""
    return bulk_deeds(deduplicated_sales(spark, base_dir))


def housing_repeat_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive sales of each parcel with their price ratio."""
    return repeat_sales(deduplicated_sales(spark, base_dir))


def housing_assessment_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median sale-to-assessment ratio per tax district."""
    return assessment_ratio(deduplicated_sales(spark, base_dir))


# -- reference SQL ----------------------------------------------------------------------------

HOUSING_INSPECT_SQL = "SELECT * FROM housing"

STANDARDIZE_DATE_SQL = "SELECT *, CAST(SaleDate AS DATE) AS SaleDateConverted FROM housing"

MISSING_ADDRESS_SQL = "SELECT * FROM housing WHERE PropertyAddress IS NULL"

FILL_CANDIDATES_SQL = """
SELECT a.ParcelID, a.PropertyAddress, b.ParcelID AS DonorParcelID,
       b.PropertyAddress AS DonorAddress,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS FilledAddress
FROM housing a JOIN housing b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""

# The smallest address of another sale of the parcel fills a missing one.
FILL_ADDRESS_SQL = """
SELECT * REPLACE (coalesce(PropertyAddress,
         (SELECT min(b.PropertyAddress) FROM housing b
          WHERE b.ParcelID = a.ParcelID AND b.UniqueID <> a.UniqueID)) AS PropertyAddress)
FROM housing a
"""

SPLIT_PROPERTY_ADDRESS_SQL = """
SELECT *,
       CASE WHEN strpos(PropertyAddress, ',') > 0
            THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
            ELSE PropertyAddress END AS PropertySplitAddress,
       CASE WHEN strpos(PropertyAddress, ',') > 0
            THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END AS PropertySplitCity
FROM housing
"""

SPLIT_OWNER_ADDRESS_SQL = """
SELECT * EXCLUDE (p),
       CASE WHEN len(p) <= 4 THEN nullif(p[-3], '') END AS OwnerSplitAddress,
       CASE WHEN len(p) <= 4 THEN nullif(p[-2], '') END AS OwnerSplitCity,
       CASE WHEN len(p) <= 4 THEN nullif(p[-1], '') END AS OwnerSplitState
FROM (SELECT *, string_split(replace(OwnerAddress, ',', '.'), '.') AS p FROM housing)
"""

VACANT_COUNTS_SQL = """
SELECT SoldAsVacant, count(SoldAsVacant) AS ResponseCount FROM housing GROUP BY SoldAsVacant
"""

RECODE_VACANT_SQL = """
SELECT * REPLACE (CASE WHEN upper(rtrim(SoldAsVacant)) = 'Y' THEN 'Yes'
                       WHEN upper(rtrim(SoldAsVacant)) = 'N' THEN 'No'
                       ELSE SoldAsVacant END AS SoldAsVacant)
FROM housing
"""

VACANT_COUNTS_RECODED_SQL = f"""
SELECT SoldAsVacant, count(SoldAsVacant) AS ResponseCount
FROM ({RECODE_VACANT_SQL}) GROUP BY SoldAsVacant
"""

_NUMBERED_SQL = f"""
SELECT *, CAST(row_number() OVER (
         PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
         ORDER BY UniqueID) AS INTEGER) AS row_num
FROM ({FILL_ADDRESS_SQL})
"""

FIND_DUPLICATES_SQL = f"SELECT * FROM ({_NUMBERED_SQL}) WHERE row_num > 1"

REMOVE_DUPLICATES_SQL = f"SELECT * EXCLUDE (row_num) FROM ({_NUMBERED_SQL}) WHERE row_num = 1"

# The whole cleaning chain: fill, split, recode, deduplicate, drop.
CLEAN_SQL = f"""
WITH f AS ({FILL_ADDRESS_SQL}),
s AS (
  SELECT *, CAST(SaleDate AS DATE) AS SaleDateConverted,
         CASE WHEN strpos(PropertyAddress, ',') > 0
              THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1)
              ELSE PropertyAddress END AS PropertySplitAddress,
         CASE WHEN strpos(PropertyAddress, ',') > 0
              THEN substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END AS PropertySplitCity,
         string_split(replace(OwnerAddress, ',', '.'), '.') AS p
  FROM f
),
o AS (
  SELECT * EXCLUDE (p) REPLACE (
           CASE WHEN upper(rtrim(SoldAsVacant)) = 'Y' THEN 'Yes'
                WHEN upper(rtrim(SoldAsVacant)) = 'N' THEN 'No'
                ELSE SoldAsVacant END AS SoldAsVacant),
         CASE WHEN len(p) <= 4 THEN nullif(p[-3], '') END AS OwnerSplitAddress,
         CASE WHEN len(p) <= 4 THEN nullif(p[-2], '') END AS OwnerSplitCity,
         CASE WHEN len(p) <= 4 THEN nullif(p[-1], '') END AS OwnerSplitState,
         row_number() OVER (
           PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
           ORDER BY UniqueID) AS rn
  FROM s
)
SELECT * EXCLUDE (rn, OwnerAddress, PropertyAddress, TaxDistrict, SaleDate)
FROM o WHERE rn = 1
"""

_CITY = "nullif(upper(trim(PropertySplitCity)), '')"
_OWNER = "nullif(upper(regexp_replace(trim(OwnerName), ' +', ' ', 'g')), '')"

VACANT_SHARE_BY_CITY_SQL = f"""
SELECT city, count(*) FILTER (WHERE flag IN ('YES', 'NO')) AS sales,
       count(*) FILTER (WHERE flag = 'YES') AS vacant_sales,
       CAST(count(*) FILTER (WHERE flag = 'YES') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE flag IN ('YES', 'NO')), 0) AS vacant_share
FROM (SELECT {_CITY} AS city, upper(trim(SoldAsVacant)) AS flag FROM ({CLEAN_SQL}))
WHERE city IS NOT NULL GROUP BY city
"""

MONTHLY_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', SaleDateConverted) AS DATE) AS month, count(*) AS sale_count,
       sum(SalePrice) AS total_price, avg(SalePrice) AS avg_price
FROM ({CLEAN_SQL}) WHERE SaleDateConverted IS NOT NULL GROUP BY 1
"""

PRICE_BY_CITY_YEAR_SQL = f"""
SELECT city, CAST(year(SaleDateConverted) AS INTEGER) AS year, count(*) AS sale_count,
       avg(SalePrice) AS avg_price, max(SalePrice) AS max_price
FROM (SELECT *, {_CITY} AS city FROM ({CLEAN_SQL}))
WHERE city IS NOT NULL AND SaleDateConverted IS NOT NULL GROUP BY 1, 2
"""

OWNER_HOLDINGS_SQL = f"""
SELECT owner, count(DISTINCT ParcelID) AS parcel_count, count(*) AS sale_count
FROM (SELECT *, {_OWNER} AS owner FROM ({CLEAN_SQL})) WHERE owner IS NOT NULL
GROUP BY owner HAVING count(DISTINCT ParcelID) >= 2
"""

OWNER_STATE_COUNTS_SQL = f"""
SELECT nullif(upper(trim(OwnerSplitState)), '') AS state, count(*) AS sale_count,
       count(DISTINCT ParcelID) AS parcel_count
FROM ({CLEAN_SQL}) GROUP BY 1
"""

CITY_VARIANTS_SQL = f"""
SELECT upper(regexp_replace(trim(PropertySplitCity), ' +', ' ', 'g')) AS normalized_city,
       PropertySplitCity AS variant, count(*) AS row_count
FROM ({SPLIT_PROPERTY_ADDRESS_SQL}) WHERE PropertySplitCity IS NOT NULL GROUP BY 2
"""

ADDRESS_CONFLICTS_SQL = """
SELECT ParcelID, count(DISTINCT PropertyAddress) AS address_count,
       list_sort(list(DISTINCT PropertyAddress)) AS addresses
FROM housing WHERE ParcelID IS NOT NULL AND PropertyAddress IS NOT NULL
GROUP BY ParcelID HAVING count(DISTINCT PropertyAddress) >= 2
"""

BULK_DEEDS_SQL = f"""
SELECT LegalReference, count(DISTINCT ParcelID) AS parcel_count, count(*) AS row_count,
       min(SaleDate) AS first_sale_date, max(SalePrice) AS max_price
FROM ({REMOVE_DUPLICATES_SQL}) WHERE LegalReference IS NOT NULL
GROUP BY LegalReference HAVING count(DISTINCT ParcelID) >= 2
"""

REPEAT_SALES_SQL = f"""
SELECT * FROM (
  SELECT ParcelID,
         lag(UniqueID) OVER w AS previous_unique_id, UniqueID AS unique_id,
         lag(SaleDate) OVER w AS previous_sale_date, SaleDate AS sale_date,
         lag(SalePrice) OVER w AS previous_price, SalePrice AS price,
         SalePrice / NULLIF(lag(SalePrice) OVER w, 0) AS price_ratio
  FROM ({REMOVE_DUPLICATES_SQL}) WHERE ParcelID IS NOT NULL
  WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate, UniqueID)
) WHERE previous_unique_id IS NOT NULL
"""

ASSESSMENT_RATIO_SQL = f"""
SELECT TaxDistrict, count(*) AS ratio_count, median(SalePrice / TotalValue) AS median_ratio
FROM ({REMOVE_DUPLICATES_SQL})
WHERE TaxDistrict IS NOT NULL AND SalePrice > 0 AND TotalValue > 0 GROUP BY TaxDistrict
"""

# Deduplication of the sales as stored (no address fill), as a stream maintains it.
REMOVE_DUPLICATES_NO_FILL_SQL = """
SELECT * EXCLUDE (row_num) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
           ORDER BY UniqueID) AS row_num
  FROM housing
) WHERE row_num = 1
"""
