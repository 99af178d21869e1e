"""Every query with reference SQL equals it on the small odd tables."""

import pytest
from cifharvest.plans import jobs
from cifharvest.reference_sql import reference_sql
from compare import diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


def job(name):
    return getattr(jobs, name)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd", duck(f"{data_root}/odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference(spark, odd, name):
    sf_dir, con = odd
    df = job(name)(spark, sf_dir)
    got, want = rows_of_spark(df), rows_of_duck(con, SQL[name], df.columns)
    assert got == want, diff(got, want)
