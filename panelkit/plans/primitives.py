"""The building blocks of the exploration and cleaning scripts, each as a small job.

Every job here applies one operation - a scan, a projection, a predicate, a join, an
aggregate, a window, a sort, a scalar function or a table mutation - to the table and
columns the scripts apply it to, so each can be run and inspected on its own.  The
larger analyses in ``panelkit.plans`` are compositions of the same operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import (
    exact_percentage,
    like_ignore_case,
    part_from_right as _part_from_right,
    percentage as _percentage,
    text_to_decimal,
    text_to_number,
    text_to_whole,
    trimmed_length,
)
from panelkit.functions.numbers import NUMERIC_TEXT
from panelkit.operators import mutate
from panelkit.operators.dedup import keep_first, number_repeats
from panelkit.operators.running import running_total
from panelkit.plans import housing as H
from panelkit.plans import vaccination as V
from panelkit.plans.sqltext import sql_number, sql_pct, sql_whole
from panelkit.sources import catalog, load_table
from panelkit.sources.ingest import DEATHS_INGEST_SQL, deaths_ingest


def _deaths(spark, base_dir):
    return load_table(spark, base_dir, "covid_deaths")


def _vaccinations(spark, base_dir):
    return load_table(spark, base_dir, "covid_vaccinations")


def _housing(spark, base_dir):
    return load_table(spark, base_dir, "housing")


# -- scans, staging, views ---------------------------------------------------------------

def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the deaths panel with its declared schema, under an alias."""
    return _deaths(spark, base_dir).alias("dea")

SCAN_TABLE_SQL = "SELECT * FROM covid_deaths"


def ingest_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the deaths export into a typed table (quarantine written aside)."""
    return deaths_ingest(spark, base_dir)

INGEST_TYPED_SQL = DEATHS_INGEST_SQL


STAGED_POPULATION = "place STRING, day DATE, people DECIMAL(18,0)"


def create_staging_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new table with declared types, which convert the panel's populations on the way in."""
    catalog.drop_table_if_exists(spark, "staged_population")
    catalog.create_staging_table(spark, "staged_population", STAGED_POPULATION)
    catalog.insert_select(spark, "staged_population", _deaths(spark, base_dir).select("location", "date", "population"))
    return spark.table("staged_population")

CREATE_STAGING_TABLE_SQL = """
SELECT location AS place, CAST(date AS DATE) AS day, CAST(population AS DECIMAL(18,0)) AS people FROM covid_deaths
"""


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two inserts into one table, by position: the source columns have other names."""
    catalog.drop_table_if_exists(spark, "staged_counts")
    catalog.create_staging_table(spark, "staged_counts", "place STRING, source STRING, reported BIGINT")
    for table in ("covid_deaths", "covid_vaccinations"):
        counts = load_table(spark, base_dir, table).groupBy("location").agg(F.count(F.lit(1)).cast("string").alias("place"))
        catalog.insert_select(spark, "staged_counts", counts.select("location", F.lit(table).alias("name"), "place"))
    return spark.table("staged_counts")

INSERT_SELECT_SQL = """
SELECT location AS place, 'covid_deaths' AS source, count(*) AS reported FROM covid_deaths GROUP BY location
UNION ALL
SELECT location, 'covid_vaccinations', count(*) FROM covid_vaccinations GROUP BY location
"""


def drop_table_if_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """A table filled, dropped, and made again with other columns; only the second filling is left."""
    deaths = _deaths(spark, base_dir)
    for columns, rows in [
        ("place STRING, day DATE", deaths.select("location", "date")),
        ("continent STRING", deaths.select("continent").distinct()),
    ]:
        catalog.drop_table_if_exists(spark, "staged_places")
        catalog.create_staging_table(spark, "staged_places", columns)
        catalog.insert_select(spark, "staged_places", rows)
    return spark.table("staged_places")

DROP_TABLE_IF_EXISTS_SQL = "SELECT DISTINCT continent FROM covid_deaths"


def create_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the running totals as a view and read it."""
    return V.covid_vaccination_view(spark, base_dir)

CREATE_VIEW_SQL = V.VACCINATION_VIEW_SQL


def cte(spark: SparkSession, base_dir: str) -> DataFrame:
    """A named intermediate relation (a DataFrame variable) whose columns are renamed by position."""
    named = V.covid_vaccination_progress(spark, base_dir).drop("population_vaccination_percentage")
    return named.toDF("region", "place", "day", "people", "doses", "doses_so_far")

CTE_SQL = f"WITH named(region, place, day, people, doses, doses_so_far) AS ({V.VACCINATION_VIEW_SQL}) SELECT * FROM named"


# -- projections and predicates ---------------------------------------------------------------

def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select named columns of the deaths panel."""
    return _deaths(spark, base_dir).select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    )

PROJECT_COLUMNS_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM covid_deaths
"""


def project_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """All columns plus one computed column."""
    d = _deaths(spark, base_dir)
    return d.select("*", _percentage(text_to_number("total_deaths"), text_to_number("total_cases")).alias("death_percentage"))

PROJECT_STAR_SQL = f"""
SELECT *, {sql_pct(sql_number('total_deaths'), sql_number('total_cases'))} AS death_percentage
FROM covid_deaths
"""


def project_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    """A computed column under an alias."""
    return _deaths(spark, base_dir).select(
        "location", "date", _percentage(text_to_number("total_deaths"), text_to_number("total_cases")).alias("death_percentage")
    )

PROJECT_ALIAS_SQL = f"""
SELECT location, date, {sql_pct(sql_number('total_deaths'), sql_number('total_cases'))} AS death_percentage
FROM covid_deaths
"""


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country rows: continent present."""
    return _deaths(spark, base_dir).filter(F.col("continent").isNotNull())

FILTER_NOT_NULL_SQL = "SELECT * FROM covid_deaths WHERE continent IS NOT NULL"


def filter_is_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-aggregated rows: continent missing."""
    return _deaths(spark, base_dir).filter(F.col("continent").isNull())

FILTER_IS_NULL_SQL = "SELECT * FROM covid_deaths WHERE continent IS NULL"


def filter_like(spark: SparkSession, base_dir: str, pattern: str = "%ka%") -> DataFrame:
    """Rows whose location matches a LIKE pattern, ignoring case."""
    return _deaths(spark, base_dir).filter(like_ignore_case("location", pattern))

FILTER_LIKE_SQL = "SELECT * FROM covid_deaths WHERE location ILIKE '%ka%'"


def filter_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparisons combined with AND: country rows reporting deaths, outside World."""
    d = _deaths(spark, base_dir)
    return d.filter(F.col("continent").isNotNull() & (F.col("new_deaths") > 0) & (F.col("location") != F.lit("World")))

FILTER_COMPARE_SQL = """
SELECT * FROM covid_deaths
WHERE continent IS NOT NULL AND new_deaths > 0 AND location <> 'World'
"""


# -- joins ------------------------------------------------------------------------------------------

def join_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inner join on (location, date)."""
    return V.joined_tables(_deaths(spark, base_dir), _vaccinations(spark, base_dir))

JOIN_COMPOSITE_KEY_SQL = V.COVID_JOINED_SQL


def self_join_residual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Self-join on ParcelID with a different-UniqueID residual (address-less rows)."""
    return H.fill_candidates(_housing(spark, base_dir))

SELF_JOIN_RESIDUAL_SQL = H.FILL_CANDIDATES_SQL


# -- aggregates --------------------------------------------------------------------------------------

def group_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest whole-number total_deaths per location."""
    return _deaths(spark, base_dir).groupBy("location").agg(
        F.max(text_to_whole("total_deaths")).alias("total_death_count")
    )

GROUP_MAX_SQL = f"""
SELECT location, max({sql_whole('total_deaths')}) AS total_death_count
FROM covid_deaths GROUP BY location
"""


def group_max_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two maxima over (location, population), one over a ratio scaled afterwards."""
    return _deaths(spark, base_dir).groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        (F.max(F.try_divide(text_to_number("total_cases"), F.col("population"))) * 100).alias(
            "max_population_infection_percentage"
        ),
    )

GROUP_MAX_MULTI_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(CAST({sql_number('total_cases')} AS DOUBLE) / NULLIF(population, 0)) * 100
         AS max_population_infection_percentage
FROM covid_deaths GROUP BY location, population
"""


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums of new cases and deaths per date."""
    return _deaths(spark, base_dir).groupBy("date").agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )

GROUP_SUM_SQL = """
SELECT date, sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths
FROM covid_deaths GROUP BY date
"""


def global_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums over the whole table: exactly one row."""
    return _deaths(spark, base_dir).agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )

GLOBAL_SUM_SQL = "SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths FROM covid_deaths"


def ratio_of_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """One aggregate divided by another, null on a zero divisor."""
    return _deaths(spark, base_dir).groupBy("date").agg(
        _percentage(F.sum("new_cases"), F.sum("new_deaths")).alias("death_percentage")
    )

RATIO_OF_SUMS_SQL = f"""
SELECT date, {sql_pct('sum(new_cases)', 'sum(new_deaths)')} AS death_percentage
FROM covid_deaths GROUP BY date
"""


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null values per SoldAsVacant value; the null group counts 0."""
    return H.vacant_counts(_housing(spark, base_dir))

GROUP_COUNT_SQL = H.VACANT_COUNTS_SQL


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each combination of land use and stored vacancy flag once."""
    return _housing(spark, base_dir).select("LandUse", "SoldAsVacant").distinct()

DISTINCT_ROWS_SQL = "SELECT DISTINCT LandUse, SoldAsVacant FROM housing"


# -- windows ------------------------------------------------------------------------------------------

def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative new cases per location over dates (ties share one total)."""
    d = _deaths(spark, base_dir).select("location", "date", "new_cases")
    return running_total(d, "new_cases", ["location"], "date", "running_new_cases")

RUNNING_SUM_SQL = """
SELECT location, date, new_cases,
       sum(new_cases) OVER (PARTITION BY location ORDER BY date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_new_cases
FROM covid_deaths
"""


def row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows numbered within the duplicate key by UniqueID.

    Numbered in blocks of UniqueID with per-block offsets rather than by one window
    over each key, so a key shared by a large share of the rows spreads over tasks."""
    return number_repeats(_housing(spark, base_dir), H.DUPLICATE_KEY, "UniqueID", first=1)

ROW_NUMBER_SQL = """
SELECT *, row_number() OVER (
         PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
         ORDER BY UniqueID) AS row_num
FROM housing
"""


def filter_on_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose number within the duplicate key is above 1."""
    return H.find_duplicates(_housing(spark, base_dir))

FILTER_ON_WINDOW_SQL = f"SELECT * FROM ({ROW_NUMBER_SQL}) WHERE row_num > 1"


# -- sorts ---------------------------------------------------------------------------------------------

def sort_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted by the first and second output columns."""
    df = project_columns(spark, base_dir)
    return df.orderBy(df.columns[0], df.columns[1])

SORT_ORDINAL_SQL = PROJECT_COLUMNS_SQL


def sort_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted by ParcelID, nulls first."""
    return H.inspect(_housing(spark, base_dir))

SORT_COLUMN_SQL = H.HOUSING_INSPECT_SQL


def sort_alias_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups ranked by an aggregate's alias, descending."""
    return group_max(spark, base_dir).orderBy(F.desc_nulls_last("total_death_count"))

SORT_ALIAS_DESC_SQL = GROUP_MAX_SQL


# -- scalar functions ----------------------------------------------------------------------------------

def cast_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts as 64-bit floats ('' is 0, junk is null)."""
    return _deaths(spark, base_dir).select(
        "location", "date", "total_cases", text_to_number("total_cases").alias("total_cases_float")
    )

CAST_FLOAT_SQL = f"""
SELECT location, date, total_cases, {sql_number('total_cases')} AS total_cases_float FROM covid_deaths
"""


def cast_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts as integers (whole values only)."""
    return _deaths(spark, base_dir).select(
        "location", "date", "total_deaths", text_to_whole("total_deaths").try_cast("int").alias("total_deaths_int")
    )

CAST_INT_SQL = f"""
SELECT location, date, total_deaths, TRY_CAST({sql_whole('total_deaths')} AS INTEGER) AS total_deaths_int
FROM covid_deaths
"""


def convert_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """A timestamp's calendar date."""
    return _housing(spark, base_dir).select("UniqueID", "SaleDate", F.to_date("SaleDate").alias("SaleDateConverted"))

CONVERT_DATE_SQL = "SELECT UniqueID, SaleDate, CAST(SaleDate AS DATE) AS SaleDateConverted FROM housing"


def percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases as a percentage of population, unrounded."""
    return _deaths(spark, base_dir).select(
        "location", "date", _percentage(text_to_number("total_cases"), "population").alias("pct")
    )

PERCENTAGE_SQL = f"""
SELECT location, date, {sql_pct(sql_number('total_cases'), 'population')} AS pct FROM covid_deaths
"""


def percentage_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The percentage of whole-number decimal(18,0) measures, divided as decimals."""
    d = _deaths(spark, base_dir).select(
        "location",
        "date",
        text_to_decimal("total_cases").alias("cases"),
        F.col("population").cast("decimal(18,0)").alias("pop"),
    )
    return d.select("location", "date", "cases", "pop", exact_percentage("cases", "pop").alias("pct"))

# Numeric text read exactly, then rounded half away from zero to whole numbers.
PERCENTAGE_DECIMAL_SQL = f"""
SELECT location, date, cases, pop,
       CAST(CAST(cases AS HUGEINT) * 1000000000000000000 // NULLIF(CAST(pop AS HUGEINT), 0) AS DOUBLE) / 1e16 AS pct
FROM (SELECT location, date,
             CASE WHEN regexp_full_match(trim(total_cases), '{NUMERIC_TEXT}')
                  THEN CAST(TRY_CAST(trim(total_cases) AS DECIMAL(38,10)) AS DECIMAL(18,0)) END AS cases,
             CAST(population AS DECIMAL(18,0)) AS pop
      FROM covid_deaths)
"""


def null_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero daily deaths turned into null."""
    return _deaths(spark, base_dir).select("location", "date", F.nullif(F.col("new_deaths"), F.lit(0.0)).alias("new_deaths"))

NULL_IF_SQL = "SELECT location, date, NULLIF(new_deaths, 0.0) AS new_deaths FROM covid_deaths"


def if_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """A missing property address replaced by the owner address."""
    return _housing(spark, base_dir).select(
        "UniqueID", F.coalesce("PropertyAddress", "OwnerAddress").alias("address")
    )

IF_NULL_SQL = "SELECT UniqueID, coalesce(PropertyAddress, OwnerAddress) AS address FROM housing"


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vacancy flag recoded with CASE WHEN."""
    return H.recode_vacant(_housing(spark, base_dir)).select("UniqueID", "SoldAsVacant")

CASE_WHEN_SQL = f"SELECT UniqueID, SoldAsVacant FROM ({H.RECODE_VACANT_SQL})"


def char_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """1-based position of the first comma (0 when absent)."""
    return _housing(spark, base_dir).select(
        "UniqueID", "PropertyAddress", F.locate(",", F.col("PropertyAddress")).alias("comma_at")
    )

CHAR_INDEX_SQL = "SELECT UniqueID, PropertyAddress, strpos(PropertyAddress, ',') AS comma_at FROM housing"


def substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street and city from per-row substring bounds."""
    return H.split_property_address(_housing(spark, base_dir)).select(
        "UniqueID", "PropertyAddress", "PropertySplitAddress", "PropertySplitCity"
    )

SUBSTRING_SQL = f"""
SELECT UniqueID, PropertyAddress, PropertySplitAddress, PropertySplitCity
FROM ({H.SPLIT_PROPERTY_ADDRESS_SQL})
"""


def len_trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address length ignoring trailing spaces."""
    return _housing(spark, base_dir).select(
        "UniqueID", "PropertyAddress", trimmed_length("PropertyAddress").alias("address_length")
    )

LEN_TRIMMED_SQL = "SELECT UniqueID, PropertyAddress, length(rtrim(PropertyAddress)) AS address_length FROM housing"


def replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commas in the owner address replaced by dots."""
    return _housing(spark, base_dir).select(
        "UniqueID", F.replace(F.col("OwnerAddress"), F.lit(","), F.lit(".")).alias("dotted")
    )

REPLACE_SQL = "SELECT UniqueID, replace(OwnerAddress, ',', '.') AS dotted FROM housing"


def part_from_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """The owner state: the last dot-separated part after commas become dots."""
    dotted = F.replace(F.col("OwnerAddress"), F.lit(","), F.lit("."))
    return _housing(spark, base_dir).select("UniqueID", _part_from_right(dotted, 1).alias("OwnerSplitState"))

PART_FROM_RIGHT_SQL = f"SELECT UniqueID, OwnerSplitState FROM ({H.SPLIT_OWNER_ADDRESS_SQL})"


# -- table mutations ------------------------------------------------------------------------------------

def add_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """An all-null date column appended to the sales."""
    return mutate.add_column(_housing(spark, base_dir), "SaleDateConverted", "date")

ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS DATE) AS SaleDateConverted FROM housing"


def update_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The appended column set from each row's SaleDate."""
    h = mutate.add_column(_housing(spark, base_dir), "SaleDateConverted", "date")
    return mutate.update_set(h, "SaleDateConverted", F.to_date("SaleDate"))

UPDATE_SET_SQL = H.STANDARDIZE_DATE_SQL


def update_from_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing addresses updated from another sale of the parcel."""
    return mutate.update_from_group(_housing(spark, base_dir), "PropertyAddress", "ParcelID")

UPDATE_FROM_JOIN_SQL = H.FILL_ADDRESS_SQL


def delete_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales with a zero price deleted; rows where the test is null stay."""
    return mutate.delete_where(_housing(spark, base_dir), F.col("SalePrice") == 0)

DELETE_WHERE_SQL = "SELECT * FROM housing WHERE NOT coalesce(SalePrice = 0, false)"


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unused columns removed after a deduplication."""
    h = keep_first(_housing(spark, base_dir), H.DUPLICATE_KEY, "UniqueID")
    return mutate.drop_columns(h, H.DROPPED)

DROP_COLUMNS_SQL = f"""
SELECT * EXCLUDE (row_num, OwnerAddress, PropertyAddress, TaxDistrict, SaleDate)
FROM ({ROW_NUMBER_SQL}) WHERE row_num = 1
"""
