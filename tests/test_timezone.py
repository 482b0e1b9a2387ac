"""Zone-less timestamps give the same answers whatever the session time zone."""

import pytest

from datasets import data_dir
from oracle import compare, duck
from test_oracle import CASES

SENSITIVE = ["trip_duration", "calendar_parts", "enrich_trips", "scope_to_date", "check_date_range",
             "quality_report", "zone_hour_from_raw", "stamp_processing", "table_extent"]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", SENSITIVE)
def test_session_zone_does_not_matter(new_york, name):
    job, sql = CASES[name]
    path = data_dir("odd")
    ok, msg = compare(job(new_york, path), duck(path), sql)
    assert ok, msg
