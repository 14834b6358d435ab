"""Command-line interface: ``python -m auditcast JOB DATA_DIR OUTPUT_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from auditcast.catalog import Job, jobs
from auditcast.runtime import session_builder
from auditcast.sources.store import Outputs


def main(
    argv: Sequence[str] | None = None, known: dict[str, Job] | None = None
) -> None:
    """Run a job, write its DataFrame as ``result`` alongside its other outputs, and show the first rows.

    ``known`` maps names to the available jobs and defaults to the fraud detection and forecasting jobs.
    """
    known = known or jobs()
    job_help = "\n".join(
        f"  {name:31}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in known.items()
    )
    parser = argparse.ArgumentParser(
        prog="auditcast",
        description="Run a job on a folder of tables.",
        epilog=f"jobs:\n{job_help}".replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=known, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "output_dir", help="the folder for results; reuse it to resume or update"
    )
    parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the job's keyword arguments"
    )
    args = parser.parse_args(argv)

    job = known[args.job]
    try:
        job_kwargs = dict(_parse_setting(job, setting) for setting in args.settings)
        if "output_dir" in inspect.signature(job).parameters:
            job_kwargs["output_dir"] = args.output_dir
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    spark = session_builder(f"auditcast {args.job}").getOrCreate()
    result = Outputs(spark, args.output_dir)["result"]
    result.write(job(spark, args.data_dir, **job_kwargs)).show()
    print(f"Stored in {result.current_path()}")


def _parse_setting(job: Job, setting: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``. String parameters take the raw value; others parse it as JSON (a number or boolean)."""
    name, separator, value = setting.partition("=")
    parameter = inspect.signature(job).parameters.get(name)
    if separator and parameter and parameter.annotation.startswith("str"):
        return name, value
    try:
        return name, json.loads(value.lower())
    except ValueError:
        raise ValueError(f"cannot read the setting {setting!r}") from None
