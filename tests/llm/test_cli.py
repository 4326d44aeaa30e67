from pathlib import Path

from slopewise.cli import all_jobs, main
from slopewise.llm import jobs


def test_every_job_is_in_readme_and_supports_describe(capsys):
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    for name in all_jobs([jobs]):
        main(["describe", name], [jobs])
        assert f"`{name}`" in readme and name in capsys.readouterr().out


def test_job_runs_from_cli(spark, samples, tmp_path, monkeypatch):
    monkeypatch.setattr("slopewise.cli.build_session", lambda settings: spark)
    path_args = [
        "--data-dir",
        str(samples / "sf0.001"),
        "--state-dir",
        f"{tmp_path}/index",
    ]
    main(
        ["run", "exact_copy_groups", *path_args, "--output", f"{tmp_path}/out"], [jobs]
    )
    kept_count = spark.read.parquet(f"{tmp_path}/out").filter("kept").count()
    assert 0 < kept_count == spark.read.parquet(f"{tmp_path}/index/entries").count()
