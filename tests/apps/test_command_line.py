import pytest

from rowtide.__main__ import parse_job_parameters, main
from rowtide.jobs import auditing, ingestion, progress
from rowtide.sources import RowBudget


def test_lists_jobs_with_descriptions_when_given_no_arguments(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["hot_keys"].startswith("Rank the most changed")
    assert "entity_amounts" not in descriptions


def test_prints_job_help_when_given_no_input_dir(capsys):
    main(["hot_keys"])
    assert capsys.readouterr().out.endswith("    top=100\n")


def test_runs_job_with_parameters_and_saves_result(spark, billing_dir, tmp_path):
    main(["hot_keys", billing_dir, "top=3", "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


@pytest.mark.parametrize(
    ("job", "settings", "expected"),
    [
        (progress.batch_plan_strict, {"budgets": "[5, 10]"}, {"budgets": [5, 10]}),
        (auditing.state_as_of_time, {"time": "2025"}, {"time": "2025"}),
        (auditing.state_as_of_time, {"out_dir": "7"}, {"out_dir": "7"}),
        (
            ingestion.numeric_offset_stream,
            {"max_events": "9"},
            {"batch_rule": RowBudget(9)},
        ),
    ],
)
def test_parses_settings_into_typed_parameters(job, settings, expected):
    assert parse_job_parameters(job, settings) == expected


def test_rejects_unknown_setting():
    with pytest.raises(ValueError, match="no parameter budget"):
        parse_job_parameters(progress.consumer_lag, {"budget": "5"})
