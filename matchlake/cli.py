"""Command-line interface: build a warehouse, query it with SQL, or run a single job on input tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.catalog import discover_jobs
from matchlake.plans.builds import apply_changes, build_warehouse
from matchlake.plans.views import create_views
from matchlake.raw.loading import read_landed_documents, reload_folder
from matchlake.session import build_session
from matchlake.sources.warehouse import Warehouse
from matchlake.tables import CORRECTIONS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, or write it as Parquet if `--output` is set."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job)}")
        return
    result_df = options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _handle_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = (
        options.landing_dir,
        _read_corrections(spark, options),
        options.warehouse_dir,
    )
    return _summarize_checks(
        build_warehouse(spark, *inputs, options.corrected_facts, options.enforce_widths)
    )


def _handle_update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    raw_df = reload_folder(warehouse, options.landing_dir, options.path)
    return _summarize_checks(
        apply_changes(warehouse, raw_df, _read_corrections(spark, options))
    )


def _read_corrections(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(CORRECTIONS.ddl).parquet(*options.corrections)


def _summarize_checks(checks_df: DataFrame) -> DataFrame:
    summary_df = (
        checks_df.filter("rule != 'any_foreign_key'")
        .groupBy("table_name", "row_count")
        .sum("violations")
    )
    return summary_df.toDF("table_name", "row_count", "violations").orderBy(
        "table_name"
    )


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    create_views(Warehouse(spark, options.warehouse_dir))
    return spark.sql(options.statement)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: value
        for name in ("warehouse_dir", "match_number")
        if (value := getattr(options, name)) is not None
    }
    job_params = inspect.signature(job).parameters
    if "warehouse_dir" in job_kwargs and "warehouse_dir" not in job_params:
        raise SystemExit(
            f"{options.job} writes no tables, so it takes no --warehouse-dir"
        )
    if "match_number" in job_kwargs and "match_number" not in job_params:
        raise SystemExit(
            f"{options.job} covers all matches, so it takes no --match-number"
        )
    return job(spark, options.data_dir, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common_parser.add_argument(
        "--output",
        help="new folder to write the result to, instead of printing its first rows",
    )

    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")

    load_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    load_parser.add_argument("landing_dir")
    load_parser.add_argument("warehouse_dir")
    load_parser.add_argument(
        "--corrections",
        action="append",
        default=[],
        help="Parquet table of key corrections",
    )

    build_parser = subparsers.add_parser(
        "build",
        parents=[load_parser],
        help="turn a folder of JSON files into the star schema",
    )
    build_parser.add_argument(
        "--corrected-facts",
        action="store_true",
        help="also load facts that count each ball once",
    )
    build_parser.add_argument(
        "--enforce-widths",
        action="store_true",
        help="quarantine fact rows with too great a value",
    )
    build_parser.set_defaults(run=_handle_build)

    update_parser = subparsers.add_parser(
        "update",
        parents=[load_parser],
        help="carry new files and corrections into a build",
    )
    update_parser.add_argument(
        "--path", default="", help="the one file or subfolder to reload"
    )
    update_parser.set_defaults(run=_handle_update)

    peek_parser = subparsers.add_parser(
        "peek",
        parents=[common_parser],
        help="show landed documents in place, without loading them",
    )
    peek_parser.add_argument("landing_dir")
    peek_parser.add_argument(
        "path",
        nargs="?",
        default="",
        help="a file or subfolder; by default the whole folder",
    )
    peek_parser.set_defaults(
        run=lambda spark, options: read_landed_documents(
            spark, options.landing_dir, options.path
        )
    )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="run a Spark SQL statement on a warehouse's tables",
    )
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(run=_handle_sql)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--warehouse-dir",
        help="where the job keeps its tables; by default a new folder",
    )
    run_parser.add_argument(
        "--match-number",
        type=int,
        help="the one match that a listing or spot check shows",
    )
    run_parser.set_defaults(run=_handle_run)
    return parser
