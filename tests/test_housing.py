import pytest
from pyspark.sql import functions as F

from panelkit.plans import housing as H
from panelkit.sources.tables import load_table
from tests.compare import assert_same_rows

CASES = [
    (H.housing_inspect, H.HOUSING_INSPECT_SQL),
    (H.housing_standardize_date, H.STANDARDIZE_DATE_SQL),
    (H.housing_missing_address, H.MISSING_ADDRESS_SQL),
    (H.housing_fill_candidates, H.FILL_CANDIDATES_SQL),
    (H.housing_fill_address, H.FILL_ADDRESS_SQL),
    (H.housing_split_property_address, H.SPLIT_PROPERTY_ADDRESS_SQL),
    (H.housing_split_owner_address, H.SPLIT_OWNER_ADDRESS_SQL),
    (H.housing_vacant_counts, H.VACANT_COUNTS_SQL),
    (H.housing_recode_vacant, H.RECODE_VACANT_SQL),
    (H.housing_vacant_counts_recoded, H.VACANT_COUNTS_RECODED_SQL),
    (H.housing_find_duplicates, H.FIND_DUPLICATES_SQL),
    (H.housing_remove_duplicates, H.REMOVE_DUPLICATES_SQL),
    (H.housing_clean, H.CLEAN_SQL),
    (H.housing_vacant_share_by_city, H.VACANT_SHARE_BY_CITY_SQL),
    (H.housing_monthly_volume, H.MONTHLY_VOLUME_SQL),
    (H.housing_price_by_city_year, H.PRICE_BY_CITY_YEAR_SQL),
    (H.housing_owner_holdings, H.OWNER_HOLDINGS_SQL),
    (H.housing_owner_state_counts, H.OWNER_STATE_COUNTS_SQL),
    (H.housing_city_variants, H.CITY_VARIANTS_SQL),
    (H.housing_address_conflicts, H.ADDRESS_CONFLICTS_SQL),
    (H.housing_bulk_deeds, H.BULK_DEEDS_SQL),
    (H.housing_repeat_sales, H.REPEAT_SALES_SQL),
    (H.housing_assessment_ratio, H.ASSESSMENT_RATIO_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("block_bits", [0, 1, 3, 20])
def test_numbering_split_into_blocks_matches_brute_force(spark, block_bits):
    from collections import Counter

    from panelkit.operators.dedup import number_repeats

    # Made-up records: one hot key with many ids, exact copies, null keys, a lone row.
    rows = [("hot", "a", i) for i in range(1, 40)] + [("hot", "a", 7)] * 3 + [("hot", "a", 30)]
    rows += [(None, None, 5), (None, None, 2), (None, None, 2), ("x", None, 9), ("solo", "b", 1)]
    rows += [("hot", "a", -3), ("hot", "a", -4), ("hot", "a", None), (None, None, None)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, id long")
    got = Counter(tuple(r) for r in number_repeats(df, ["k1", "k2"], "id", block_bits=block_bits).collect())
    expected = Counter()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=lambda r: (r[2] is not None, r[2] or 0)), start=1):
            if n > 1:
                expected[(*r, n)] += 1
    assert got == expected


def test_numbering_looks_only_at_groups_with_repeats(spark):
    from panelkit.operators.dedup import in_groups_of, number_repeats

    # Made-up records: missing keys, zeros of both signs, no-numbers, exact copies, lone rows.
    nan = float("nan")
    rows = [("a", 0.0, 1), ("a", -0.0, 2), ("a", 0.0, 3), ("b", nan, 4), ("b", nan, 4), (None, None, 5), (None, None, None)]
    lone = [("a", 1.0, 6), ("a", None, 7), (None, 0.0, 8), ("c", nan, 9)]
    df = spark.createDataFrame(rows + lone, "k string, price double, id long")
    assert sorted(str(tuple(r)) for r in in_groups_of(df, ["k", "price"], 2).collect()) == sorted(map(str, rows))
    every = number_repeats(df, ["k", "price"], "id", first=1).select("k", "id", "row_num")
    for first in (2, 3):
        some = number_repeats(df, ["k", "price"], "id", first=first).select("k", "id", "row_num")
        assert _bag(some) == _bag(every.filter(F.col("row_num") >= first)) and some.count() == (4, 1)[first - 2]
    assert number_repeats(df.limit(0), ["k", "price"], "id").count() == 0


def _nulls_first_sorted(values):
    keys = [(v is not None, v if v is not None else "") for v in values]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_sorted_outputs_keep_their_order(spark, odd):
    # Several output partitions, so order must hold across them as well as within.
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert _nulls_first_sorted([r.ParcelID for r in H.housing_inspect(spark, odd).collect()])
        assert _nulls_first_sorted([r.ParcelID for r in H.housing_fill_candidates(spark, odd).collect()])
        assert _nulls_first_sorted([r.PropertyAddress for r in H.housing_find_duplicates(spark, odd).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def _bag(df):
    return sorted((tuple((x is None, str(x)) for x in r) for r in df.collect()))


def test_cleaning_steps_are_idempotent_and_ignore_partitioning(spark, odd):
    h = load_table(spark, odd, "housing")
    shuffled = h.repartition(7, F.rand(seed=3))
    for step in (H.fill_address, H.recode_vacant, H.remove_duplicates, H.clean):
        once = step(h)
        assert _bag(step(shuffled)) == _bag(once), step.__name__
        if step is not H.clean:
            assert _bag(step(once)) == _bag(once), step.__name__


def test_fill_keeps_rows_and_existing_addresses(spark, odd):
    h = load_table(spark, odd, "housing")
    filled = H.fill_address(h)
    assert filled.count() == h.count()
    before = h.filter(F.col("PropertyAddress").isNotNull()).select("UniqueID", "PropertyAddress")
    after = filled.select("UniqueID", F.col("PropertyAddress").alias("filled"))
    kept = before.join(after, "UniqueID").filter(F.col("PropertyAddress") != F.col("filled"))
    assert kept.count() == 0
    # Repeating the candidate search after the fill finds no donor for a missing address.
    assert H.fill_candidates(filled).filter(F.col("DonorAddress").isNotNull()).count() == 0


def test_split_rebuilds_addresses_and_recode_leaves_no_flags(spark, odd):
    h = load_table(spark, odd, "housing")
    split = H.split_property_address(h).filter(F.col("PropertyAddress").contains(","))
    rebuilt = F.concat(F.col("PropertySplitAddress"), F.lit(","), F.col("PropertySplitCity"))
    assert split.filter(~rebuilt.eqNullSafe(F.col("PropertyAddress"))).count() == 0
    recoded = H.recode_vacant(h)
    assert recoded.count() == h.count()
    left = recoded.filter(F.upper(F.rtrim("SoldAsVacant")).isin("Y", "N")).count()
    assert left == 0


def test_duplicate_search_and_removal_partition_the_input(spark, odd):
    filled = H.fill_address(load_table(spark, odd, "housing"))
    repeats = H.find_duplicates(filled).drop("row_num")
    kept = H.remove_duplicates(filled)
    assert repeats.count() + kept.count() == filled.count()
    assert _bag(repeats.unionByName(kept)) == _bag(filled)
    assert H.find_duplicates(kept).count() == 0
