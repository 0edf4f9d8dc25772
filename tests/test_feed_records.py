import pytest

from heatspell.plans import feed_jobs
from heatspell.plans.reference_sql import reference_sql
from tests.support import assert_same_rows, data_dir, duck_for

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heatwave_records_match_reference_sql(spark, folder):
    tables = data_dir(folder)
    n = assert_same_rows(
        feed_jobs.feed_heatwave_records(spark, tables), duck_for(tables), reference_sql("heatwave_records")
    )
    assert n > 0
