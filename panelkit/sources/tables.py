"""Declared schemas of the input tables and how to read them.

Tables are read with their declared schema rather than an inferred one, so a column
that a file lacks reads as null instead of shifting types, and Parquet pushdown and
column pruning apply to every job that selects from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from 'name type, ...' with the simple types above (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


COVID_DEATHS = _schema(
    "iso_code string, continent string, location string, date timestamp_ntz, "
    "population double, total_cases string, new_cases double, total_deaths string, "
    "new_deaths double, icu_patients string"
)
COVID_VACCINATIONS = _schema(
    "iso_code string, continent string, location string, date timestamp_ntz, "
    "new_tests string, total_vaccinations string, people_vaccinated string, "
    "new_vaccinations string"
)
COVID_FULL_COURSES = _schema(
    "iso_code string, location string, date timestamp_ntz, people_fully_vaccinated string"
)
DEATHS_UPLOAD_LINES = _schema(
    "file_name string, line_no int, line string, received_at timestamp_ntz"
)
HOUSING = _schema(
    "UniqueID bigint, ParcelID string, LandUse string, PropertyAddress string, "
    "SaleDate timestamp_ntz, SalePrice double, LegalReference string, "
    "SoldAsVacant string, OwnerName string, OwnerAddress string, Acreage double, "
    "TaxDistrict string, LandValue double, BuildingValue double, TotalValue double, "
    "YearBuilt int, Bedrooms int, FullBath int, HalfBath int"
)

SCHEMAS: dict[str, T.StructType] = {
    "covid_deaths": COVID_DEATHS,
    "covid_vaccinations": COVID_VACCINATIONS,
    "covid_full_courses": COVID_FULL_COURSES,
    "deaths_upload_lines": DEATHS_UPLOAD_LINES,
    "housing": HOUSING,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
