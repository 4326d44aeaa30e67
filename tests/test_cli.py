from pathlib import Path

import pytest

from slopewise.cli import all_jobs, main
from slopewise.jobs import features_sql, panels_sql, tables_sql
from slopewise.sources.stored import StoredTable
from slopewise.sources.tables import read_table
from tests.compare import assert_matches_sql

REVENUE_OPTIONS = [
    *("--keys", "analytic_id", "register_date", "--date-column", "month_id"),
    *(
        "--order-by",
        "ddate",
        "--order-by",
        "crm_subscription_id",
        "--order-by",
        "month_id",
    ),
]


@pytest.fixture(autouse=True)
def keep_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("slopewise.cli.build_session", lambda settings: spark)


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in guide] == []


def test_features_command_reads_and_writes_catalog_tables(spark, awkward_dir):
    read_table(spark, awkward_dir, "revenue_monthly").createOrReplaceTempView("bills")
    main(["features", "--table", "bills", *REVENUE_OPTIONS, "--save-as", "bill_trends"])
    assert_matches_sql(
        spark.table("bill_trends"), features_sql.FOUR_MONTHS_OF_TRENDS, awkward_dir
    )


def test_panel_command_reads_and_writes_parquet(spark, awkward_dir, tmp_path):
    source_args = ["--path", f"{awkward_dir}/revenue_monthly.parquet"]
    main(
        [
            "panel",
            *source_args,
            *REVENUE_OPTIONS,
            "--num-month",
            "1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), panels_sql.MONTHLY_PANEL, awkward_dir
    )


def test_features_command_reads_csv_and_prints_result(tmp_path, capsys):
    (tmp_path / "sales.csv").write_text(
        "shop,day,sold\na,2019-05-01,1\na,2019-05-02,4\n"
    )
    source_args = ["--path", f"{tmp_path}/sales.csv", "--format", "csv"]
    source_args += ["--read-option", "header=true", "--read-option", "inferSchema=true"]
    spec_args = (
        "--keys shop --date-column day --mode daily --feature-range 2 --window-size 2"
    )
    main(["features", *source_args, *spec_args.split(), "--layout", "long"])
    assert (
        "|a|2019-05-02|sold|0|3.0|-2.0|NULL|NULL|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_job_writes_table_to_state_dir(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "service_charge_pivot",
            "--data-dir",
            awkward_dir,
            "--state-dir",
            str(tmp_path),
        ]
    )
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, tables_sql.MONTHLY_AMOUNTS_BY_GROUP, awkward_dir)


def test_describe_supports_every_job(capsys):
    for name in all_jobs():
        main(["describe", name])
    assert "--rebuild-months" in capsys.readouterr().out


def test_job_accepts_scoring_day_and_wide_flag(spark, awkward_dir, tmp_path):
    args = ["run", "lag_panel_daily_multi_anchor", "--data-dir", awkward_dir]
    main(
        [*args, "--scoring-day", "2019-03-31", "--wide", "--output", f"{tmp_path}/wide"]
    )
    main([*args, "--scoring-day", "2019-03-31", "--output", f"{tmp_path}/long"])
    wide_by_key = {
        row[:3]: row for row in spark.read.parquet(f"{tmp_path}/wide").collect()
    }
    long_rows = spark.read.parquet(f"{tmp_path}/long").collect()
    days = sorted({str(day) for _, _, day in wide_by_key})
    assert days == ["2018-12-31", "2019-01-31", "2019-02-28", "2019-03-31"]
    assert len(long_rows) == 90 * len(wide_by_key)
    for row in long_rows:
        for measure in ("voice_sec", "data_kb", "sms_cnt"):
            assert wide_by_key[row[:3]][f"{measure}_tm{row.age}"] == row[measure]


def test_backfill_accepts_load_cutoff_and_rebuild_months(spark, awkward_dir, tmp_path):
    args = [
        "run",
        "feature_table_backfill",
        "--data-dir",
        awkward_dir,
        "--state-dir",
        str(tmp_path),
    ]
    main([*args, "--scoring-day", "2019-04-30", "--loaded-through", "2019-05-03"])
    main([*args, "--rebuild-months", "2019-04-01"])
    expected_sql = f"SELECT * EXCLUDE (month_state) FROM ({tables_sql.REVISED_HISTORY})"
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read(), expected_sql, awkward_dir
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            "features --table t --keys k --date-column d --window-size 9",
            "exceeds feature_range",
        ),
        ("run nothing --data-dir d", "there is no job"),
        ("run latest_period --data-dir d --state-dir s", "keeps no state"),
        (
            "run latest_period --data-dir d --scoring-day 2019-05-01",
            "unrecognized arguments",
        ),
        ("run velocity --data-dir d --scoring-day soon", "invalid"),
        ("list --wide", "unrecognized arguments"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
