"""Every batch job against its reference SQL, on the small tables and on the odd rows."""

import pytest

from clickstream.plans import jobs, oracles
from compare import diff

QUERIES = {name: getattr(jobs, name, None) for name in oracles.ORACLE_SQL}
QUERIES["leaderboard_report"] = jobs.leaderboard
QUERIES["page_leaderboard_report"] = jobs.page_leaderboard


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_small_tables(spark, small_dir, name):
    assert diff(QUERIES[name](spark, small_dir), small_dir, oracles.ORACLE_SQL[name]) is None


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_odd_rows(spark, odd_dir, name):
    assert diff(QUERIES[name](spark, odd_dir), odd_dir, oracles.ORACLE_SQL[name]) is None
