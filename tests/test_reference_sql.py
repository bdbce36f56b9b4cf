"""Every job with reference SQL returns exactly what the SQL states.

Runs on the 0.01 scale tables and on the small copy with NULLs, repeated rows
and repeated keys.  Rows are compared as multisets.
"""

import pytest

from adoptlens.plans import jobs
from adoptlens.plans.reference_sql import available, reference_sql
from tests.support import diff, duck, duck_rows, spark_rows

NAMES = available()
# One run for each of some ninety exports takes about as long on small tables.
LONG = {"load_from_growing_log"}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, request, dataset, name):
    if name in LONG and dataset != "odd":
        pytest.skip("compared on the odd tables only")
    data_dir = request.getfixturevalue(dataset)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(duck(data_dir), reference_sql(name))
    assert got == want, diff(got, want)
