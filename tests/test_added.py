import pytest

from starmart.plans import reports, sales
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(reports.inventory_days_of_cover, reports.INVENTORY_DAYS_OF_COVER_SQL),
                                     (sales.sales_load_rejections, sales.SALES_LOAD_REJECTIONS_SQL)],
                         ids=["inventory_days_of_cover", "sales_load_rejections"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)
