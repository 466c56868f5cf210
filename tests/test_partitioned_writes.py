"""Tests for partitioned writes in a session without the library's Spark configuration."""

from contextlib import ExitStack

from landfall import schemas
from landfall.quality.validation import quarantine_invalid_rows
from landfall.session import MAX_FILE_WRITERS_SETTING, default_setting
from tests.support import to_sas_date, executed_plans, create_df


def test_validation_does_not_sort_arrivals(spark, tmp_path, default_writers):
    valid_fields = {
        "arrdate": to_sas_date("2016-04-05"),
        "i94mon": 4.0,
        "i94visa": 2.0,
        "i94port": "NYC",
    }
    records = [
        {**valid_fields, "arrival_id": n, "i94addr": "NY" if n % 2 else "?"}
        for n in range(40)
    ]
    with executed_plans(spark) as plans:
        tables = quarantine_invalid_rows(
            create_df(spark, schemas.ARRIVALS, records), str(tmp_path / "out")
        )
    assert plans and not any("Sort" in plan for plan in plans)
    assert (tables.clean.count(), tables.quarantine.count()) == (20, 20)
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_default_setting_persists_until_last_overlapping_context_exits(
    spark, default_writers
):
    with ExitStack() as stack:
        with default_setting(spark, MAX_FILE_WRITERS_SETTING, "4"):
            stack.enter_context(default_setting(spark, MAX_FILE_WRITERS_SETTING, "4"))
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "4"
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_default_setting_does_not_override_session_value(spark, configure):
    configure(MAX_FILE_WRITERS_SETTING, 9)
    with default_setting(spark, MAX_FILE_WRITERS_SETTING, "4"):
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "9"
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "9"
