"""Tests that web exports load in small tasks without a shuffle. All events are synthetic."""

from dealtrail.streaming.web_events import load_web_exports
from tests.rows import at, configured, values
from tests.test_loading import write_export

WEEK_MICROS = 7 * 24 * 3600 * 10**6


def test_exports_are_partitioned_by_week_without_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    write_export(tmp_path / "exports", "day.json", WEEK_MICROS, 0, WEEK_MICROS)
    hints, dataframe_cls = [], type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "hint", lambda df, *hint: hints.append(hint) or df
    )
    table = load_web_exports(str(tmp_path / "exports"), warehouse)
    assert hints == []
    assert table.partitions() == ["1969-12-29", "1970-01-05"]
    assert values(table.read(), "event_at") == [
        at("1970-01-01"),
        *2 * [at("1970-01-08")],
    ]


def test_export_load_limits_task_size_and_preserves_session_settings(
    spark, warehouse, tmp_path
):
    for i in range(24):
        write_export(tmp_path / "exports", f"{i}.json", i)
    settings = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    write_export(tmp_path / "exports", "next week.json", *15 * [WEEK_MICROS])
    with configured(spark, settings):
        df = load_web_exports(str(tmp_path / "exports"), warehouse).read()
        assert {name: spark.conf.get(name) for name in settings} == settings
    rows_per_file = values(
        df.selectExpr("input_file_name() AS file").groupBy("file").count(), "count"
    )
    assert sum(rows_per_file) == 39 and rows_per_file[-3:] == [2, 7, 7]
