"""Run the price report or any other job. Locations are local paths or storage URIs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedlens import catalog
from deedlens.plans import charts, ingest, refresh, report
from deedlens.session import build_session
from deedlens.sources import files
from deedlens.streaming.landing import load_landed_files

_EVERY_HELP = "keep running, with a micro-batch at this interval, such as '1 minute'"
_REPORT_OPTIONS = {
    "low_tail": "the quantile up to which a mean price is extreme",
    "high_tail": "the quantile from which a mean price is extreme",
    "rank_error": "by what share the ranks of those quantiles may be off",
    "top_features": "how many features to name as the most correlated",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        _validate_job_args(parser, args)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deedlens").setLevel(logging.INFO)
    result = args.action(spark or build_session(f"deedlens {args.command}"), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=80)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return report.run_report(
        spark, args.input, args.output_root, _build_report_options(args)
    )


def _run_cluster_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.restore_from:
        input_dir = files.join(args.root, report.INPUT_FOLDER)
        ingest.restore_deliveries(spark.read.parquet(args.restore_from), input_dir)
    return report.run_cluster_report(spark, args.root, _build_report_options(args))


def _run_charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return charts.run_charts(
        spark, args.input, args.output_root, _build_report_options(args)
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh.refresh_folder(
        spark, args.data_dir, args.output_root, _build_report_options(args)
    )


def _build_report_options(args: argparse.Namespace) -> report.ReportOptions:
    return report.ReportOptions(
        **{name: getattr(args, name) for name in _REPORT_OPTIONS}
    )


def _run_describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.describe_csv(spark, args.input)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_landed_files(spark, args.landing_dir, args.work_dir, args.every)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return catalog.jobs()[args.job](spark, args.data_dir, **_get_job_options(args))


def _get_job_options(args: argparse.Namespace) -> dict[str, str]:
    return {
        name: value for name in ("work_dir", "every") if (value := getattr(args, name))
    }


def _validate_job_args(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    job = catalog.jobs().get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job}; 'deedlens jobs' lists them")
    for option in _get_job_options(args).keys() - catalog.parameters(job):
        parser.error(f"{args.job} takes no --{option.replace('_', '-')}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that 'run' accepts")

    def add_command(
        name: str, action, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--save", metavar="URI", help="save the result as a new Parquet folder"
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_report_command(
        name: str, action, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, summary, *arguments)
        for option, help_text in _REPORT_OPTIONS.items():
            default = getattr(report.ReportOptions, option)
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=type(default),
                default=default,
                help=f"{help_text} ({default})",
            )
        return subparser

    add_report_command(
        "report",
        _run_report,
        "write the price report for a sales CSV",
        "input",
        "output_root",
    )
    add_report_command(
        "charts",
        _run_charts,
        "write the chart data for a sales CSV",
        "input",
        "output_root",
    )
    add_report_command(
        "refresh",
        _run_refresh,
        "load, merge the feed and report",
        "data_dir",
        "output_root",
    )
    add_command(
        "describe",
        _run_describe,
        "count a CSV's rows and infer its column types",
        "input",
    )

    cluster_parser = add_report_command(
        "cluster-report",
        _run_cluster_report,
        "write the report on ROOT/input to ROOT/output",
        "root",
    )
    cluster_parser.add_argument(
        "--restore-from",
        metavar="URI",
        help="first restore ROOT/input from a table of CSV lines",
    )

    watch_parser = add_command(
        "watch", _run_watch, "load CSV files as they land", "landing_dir", "work_dir"
    )
    watch_parser.add_argument("--every", help=_EVERY_HELP)

    run_parser = add_command(
        "run", _run, "run a job on a folder of house tables", "job", "data_dir"
    )
    run_parser.add_argument(
        "--work-dir", metavar="URI", help="where the job keeps its files and tables"
    )
    run_parser.add_argument("--every", help=_EVERY_HELP)
    return parser
