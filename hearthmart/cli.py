"""The command line: import CSV files, list the jobs, or run one."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from hearthmart import plans, streaming
from hearthmart.session import build_session
from hearthmart.sources.importing import import_csv
from hearthmart.sources.schemas import TABLE_LAYOUTS


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not name.startswith(("_", "read_"))
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``(spark, data_dir)`` functions that return a DataFrame, excluding ``read_*``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs[name] = function
    return jobs


def _option(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with a line on what it does")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "options", nargs="*", type=_option, help="job arguments as name=value"
    )
    run_parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    import_parser = subparsers.add_parser(
        "import", help="store headed CSV files as an input table"
    )
    import_parser.add_argument("table", choices=TABLE_LAYOUTS)
    import_parser.add_argument(
        "files", help="a CSV file, plain or gzipped, or a folder of them"
    )
    import_parser.add_argument("data_dir", help="the folder of input tables")
    for subparser in (run_parser, import_parser):
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hearthmart").setLevel(logging.INFO)
    jobs = find_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "import":
        spark = build_session(args.master)
        import_csv(spark, args.table, args.files, args.data_dir).show()
    else:
        job, options = jobs[args.job], dict(args.options)
        valid_options = list(inspect.signature(job).parameters)[2:]
        if not options.keys() <= set(valid_options):
            parser.error(f"{args.job} takes {', '.join(valid_options) or 'no options'}")
        result_df = job(build_session(args.master), args.data_dir, **options)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=40)
