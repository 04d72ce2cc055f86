import pytest

from starmart.plans import quality
from tests.compare import assert_same

SQL_CASES = [
    (quality.check_columns, quality.CHECK_COLUMNS_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.data_quality_scorecard, quality.DATA_QUALITY_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_inventory_load_matches_reference_sql(spark, request, which):
    from starmart.plans import inventory
    base = request.getfixturevalue(which)
    assert_same(inventory.inventory_load(spark, base), inventory.INVENTORY_LOAD_SQL, base)
