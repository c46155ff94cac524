"""List, describe or run the built-in jobs.

python -m rowtide
python -m rowtide hot_keys
python -m rowtide hot_keys /data/billing top=10
python -m rowtide replicate_table_stream /data/billing out_dir=/data/replica follow=true
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from rowtide.apps.common import application_session
from rowtide.jobs.catalog import Job, discover_jobs
from rowtide.options import Options, parse_arguments
from rowtide.sources import RowBudget


def parse_job_parameters(job: Job, settings: Mapping[str, str]) -> dict[str, object]:
    """Convert string settings to job keyword arguments, parsing non-string parameters as JSON.

    For jobs that accept a ``batch_rule``, ``max_events`` sets the row budget per batch.
    """
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    for name, raw_value in settings.items():
        if name == "max_events" and "batch_rule" in job_params:
            job_kwargs["batch_rule"] = RowBudget(int(raw_value))
        elif name == "batch_rule":
            raise ValueError("give the batch rule as a row budget, max_events")
        elif name not in job_params:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        else:
            is_string = isinstance(job_params[name].default, str | None)
            job_kwargs[name] = raw_value if is_string else json.loads(raw_value)
    return job_kwargs


def describe_job(job: Job) -> str:
    """Return a job's docstring followed by its configurable parameters and their defaults."""
    _, _, *configurable_params = inspect.signature(job).parameters.values()
    defaults = [f"    {param.name}={param.default!r}" for param in configurable_params]
    return "\n".join([inspect.getdoc(job), "", *defaults])


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser("rowtide", description=__doc__.splitlines()[0])
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="job", help="none lists them"
    )
    parser.add_argument(
        "data_dir", nargs="?", help="the input tables; none describes the job"
    )
    parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's parameters"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    args = parser.parse_intermixed_args(argv)

    if not args.job:
        for name, job in jobs.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    job = jobs[args.job]
    if not args.data_dir:
        print(describe_job(job))
        return

    job_kwargs = parse_job_parameters(job, parse_arguments(args.settings))
    spark = application_session(Options({"appName": args.job}))
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
