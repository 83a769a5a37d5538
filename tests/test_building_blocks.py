"""Each building-block job against its reference SQL, on sampled and on odd tables."""

import pytest

from panelkit.plans import primitives as P
from tests.compare import assert_same_rows

JOBS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(P)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(P, name[: -len("_SQL")].lower(), None))
)


def test_every_building_block_has_reference_sql():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("job", JOBS)
def test_building_block_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(P, job)(spark, sf001), sf001, getattr(P, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("job", JOBS)
def test_building_block_on_odd_rows(spark, odd, job):
    assert_same_rows(getattr(P, job)(spark, odd), odd, getattr(P, f"{job.upper()}_SQL"))
