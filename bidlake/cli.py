"""Convert, validate, publish and explore a scrape of a procurement portal.

The exit status is 0 if the job succeeded and all checks passed, and 1 otherwise.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bidlake.audit.scoped import summarize_findings_by_buyer, run_report
from bidlake.dataset import bounds, mirror, reproduce
from bidlake.dataset.compact import TARGET_FILE_BYTES, compact_table, open_any_table
from bidlake.dataset.convert import ConversionOptions, convert_tree
from bidlake.dataset.download import build_with_provenance
from bidlake.dataset.ingest import ingest_export_files
from bidlake.dataset.manifest import write_manifest
from bidlake.dataset.recompress import recompress_tree
from bidlake.dataset.refresh import refresh_tree
from bidlake.dataset.release import release_dataset
from bidlake.dataset.upsert import upsert_listings
from bidlake.dataset.widen import add_json_columns
from bidlake.errors import CheckFailed
from bidlake.explore.stored import describe_tree, filter_table, open_table, run_sql
from bidlake.operators.digests import compare_partitions
from bidlake.plans.records import Scope
from bidlake.plans.specs import TENDER_DETAILS, TENDERS, JsonField
from bidlake.quality.validate import SAMPLE_SIZE, validate_tree
from bidlake.reports import ANALYSES, REPORTS
from bidlake.session import build_session
from bidlake.sources.locations import Location, file_writer
from bidlake.sources.scrape import Scrape
from bidlake.sources.writers import DEFAULT_ZSTD_LEVEL, MAX_ZSTD_LEVEL
from bidlake.states.retag import retag_table
from bidlake.streaming import monitoring, tables

log = logging.getLogger("bidlake")

MAX_DISPLAY_ROWS = 200

STREAM_JOBS = {
    "award-pages": tables.ConvertedAwardPages,
    "distinct-awards": tables.DistinctAwardListings,
    "current-tenders": tables.CurrentTenders,
    "page-quality": monitoring.HourlyPageQuality,
    "page-matches": monitoring.ListingPageMatches,
    "worker-sessions": monitoring.WorkerSessions,
}

ARGUMENTS = {
    "source": {"help": "folder of the raw scrape"},
    "tree": {"help": "folder of the converted tables"},
    "source_url": {"help": "where the scrape was published"},
    "table_folder": {"help": "folder of one partitioned table"},
    "newer_tree": {"help": "folder of a later release"},
    "folder": {"help": "folder in which the job keeps all its output"},
    "inbox": {"help": "folder into which the scraper delivers Parquet files"},
    "manifest": {"help": "folder of the manifest"},
    "baseline": {"help": "path of the baseline document"},
    "table": {"help": "name of a converted table"},
    "key": {"help": "JSON key, exactly as on the page"},
    "column": {"help": "name of the new column"},
    "statement": {"help": "Spark SQL over the four tables"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "job": {"choices": STREAM_JOBS},
    "--tables": {"nargs": "+", "help": "only these tables"},
    "--table": {"default": TENDER_DETAILS.name},
    "--zstd-level": {"type": int, "help": f"1 to {MAX_ZSTD_LEVEL}"},
    "--force": {"action": "store_true", "help": "write finished partitions again"},
    "--limit": {
        "type": int,
        "default": 0,
        "help": "rows per table for a trial; 0 for all",
    },
    "--by-quarter": {
        "action": "store_true",
        "help": "partition by quarter of publication",
    },
    "--ordered": {
        "action": "store_true",
        "help": "sort by key and write repeatable bytes",
    },
    "--checksums": {
        "help": "file of 'hash  name' lines; by default the source's SHA256SUMS"
    },
    "--verify-checksums": {"action": BooleanOptionalAction, "help": "always, or never"},
    "--source-url": {"help": "where the scrape was published, for the provenance"},
    "--report-path": {
        "help": "where to write the JSON report; by default into the tree"
    },
    "--sample": {
        "type": int,
        "default": SAMPLE_SIZE,
        "help": "pages to check per table",
    },
    "--seed": {"type": int, "help": "draw the sample of an earlier report again"},
    "--min-files": {"type": int, "default": bounds.Bounds.min_files},
    "--max-files": {"type": int, "default": bounds.Bounds.max_files},
    "--min-bytes": {"type": int, "default": bounds.Bounds.min_bytes},
    "--max-bytes": {"type": int, "default": bounds.Bounds.max_bytes},
    "--refetch": {"help": "new folder for the list of files to fetch again"},
    "--min-needle-length": {"type": int, "default": 0},
    "--kind": {"default": "string", "help": "amount, count, or any SQL type"},
    "--state": {},
    "--first-year": {"type": int},
    "--last-year": {"type": int},
    "--sector": {},
    "--sector-column": {"default": "product_category"},
    "--allow-incomplete": {
        "action": "store_true",
        "help": "also read a trial or failed run",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size of merged files",
    },
    "--retention-minutes": {
        "type": float,
        "default": 0,
        "help": "how long replaced files stay",
    },
    "--every": {
        "help": "keep running with this pause, such as '5 minutes'; else catch up once"
    },
    "--out": {"help": "write all result rows as Parquet into this new folder"},
}
WRITE_OPTIONS = ("--zstd-level", "--ordered", "--checksums", "--verify-checksums")
CONVERT_OPTIONS = (*WRITE_OPTIONS, "--force", "--source-url")
FILTERS = ("--state", "--first-year", "--last-year", "--sector", "--sector-column")

Command = Callable[[SparkSession, Namespace], bool]
COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand with the given `ARGUMENTS`. Its handler returns True on success."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


def _output_results(df: DataFrame, out: str | None = None) -> bool:
    if out:
        file_writer(df).parquet(out)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=64)
        log.info("up to %d rows are shown; --out stores them all", MAX_DISPLAY_ROWS)
    return True


def _output_check_results(
    df: DataFrame, pass_expr: str, out: str | None = None
) -> bool:
    """Output check results with failures first, and return whether all rows passed."""
    return (
        _output_results(df.orderBy(expr(pass_expr)), out)
        and df.filter(f"NOT ({pass_expr})").isEmpty()
    )


def _conversion_options(
    args: Namespace, **extra_options: int | bool
) -> ConversionOptions:
    return ConversionOptions(
        zstd_level=DEFAULT_ZSTD_LEVEL if args.zstd_level is None else args.zstd_level,
        ordered=args.ordered,
        checksum_list=args.checksums,
        verify_checksums=args.verify_checksums,
        provenance={"source_url": args.source_url} if args.source_url else {},
        **extra_options,
    )


def _scope(folder: str, args: Namespace) -> Scope:
    filters = (
        args.state,
        args.first_year,
        args.last_year,
        args.sector,
        args.sector_column,
    )
    return Scope(folder, *filters, args.allow_incomplete)


@command(
    "source",
    "tree",
    "--tables",
    "--limit",
    "--by-quarter",
    "--report-path",
    *CONVERT_OPTIONS,
)
def convert(spark: SparkSession, args: Namespace) -> bool:
    """Convert a scrape into a Parquet tree, resuming any interrupted run."""
    options = _conversion_options(
        args, force=args.force, row_limit=args.limit, by_quarter=args.by_quarter
    )
    outcome = convert_tree(
        spark, args.source, args.tree, args.tables, options, args.report_path
    )
    for table in outcome.tables:
        log.info("%s", table.figures())
        for failure in table.failures:
            log.error("%s", failure)
    return outcome.passed


@command("source", "source_url", "folder", "--force", *WRITE_OPTIONS)
def build(spark: SparkSession, args: Namespace) -> bool:
    """Verify a download, convert it, and write its quality report and manifest."""
    options = _conversion_options(args, force=args.force)
    return _output_results(
        build_with_provenance(spark, args.source, args.source_url, args.folder, options)
    )


@command("source", "tree", *WRITE_OPTIONS, "--source-url", "--out")
def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Refresh a tree from a newer full snapshot, rewriting only changed partitions."""
    changes_df = refresh_tree(spark, args.source, args.tree, _conversion_options(args))
    return _output_results(changes_df, args.out)


@command("table_folder", "--target-bytes", "--retention-minutes", "--out")
def compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact small files in a table's partitions."""
    table = open_any_table(spark, args.table_folder)
    retention = timedelta(minutes=args.retention_minutes)
    return _output_results(compact_table(table, args.target_bytes, retention), args.out)


@command("tree", "--out")
def describe(spark: SparkSession, args: Namespace) -> bool:
    """Summarize each partition of a converted or downloaded tree."""
    return _output_results(describe_tree(spark, args.tree), args.out)


@command("source", "tree", "--tables", "--sample", "--seed", "--report-path")
def validate(spark: SparkSession, args: Namespace) -> bool:
    """Validate a tree against its source and write the quality report."""
    outcome = validate_tree(
        spark,
        args.source,
        args.tree,
        args.report_path,
        args.tables,
        args.sample,
        args.seed,
    )
    return _output_check_results(outcome.summary(), "passed")


@command("tree", "manifest")
def manifest(spark: SparkSession, args: Namespace) -> bool:
    """Write a manifest with each file's row count, size, SHA-256 and provenance."""
    return _output_results(
        write_manifest(spark, args.tree, args.manifest).summary().drop("file_sha256")
    )


@command("tree", "--min-files", "--max-files", "--min-bytes", "--max-bytes")
def verify_bounds(spark: SparkSession, args: Namespace) -> bool:
    """Check that a tree's file count and total size are within the expected bounds."""
    limits = bounds.Bounds(
        args.min_files, args.max_files, args.min_bytes, args.max_bytes
    )
    return _output_check_results(
        bounds.check_bounds(spark, args.tree, limits), "passed"
    )


@command("manifest", "tree", "--refetch", "--out")
def verify_mirror(spark: SparkSession, args: Namespace) -> bool:
    """Verify a mirrored tree against its manifest."""
    results_df = mirror.check_mirror(spark, args.manifest, args.tree, args.refetch)
    return _output_check_results(results_df, f"status = '{mirror.OK}'", args.out)


@command("tree", "--zstd-level", "--out")
def recompress(spark: SparkSession, args: Namespace) -> bool:
    """Rewrite a tree in place at the given ZSTD level, or uncompressed if none is given."""
    partitions_df = recompress_tree(spark, args.tree, args.zstd_level)
    return _output_check_results(partitions_df, "content_equal", args.out)


@command("tree", "baseline")
def capture_baseline(spark: SparkSession, args: Namespace) -> bool:
    """Store each partition's content digest, for `reproduce-content`."""
    return reproduce.capture_baseline(spark, args.tree, args.baseline).exists()


@command("source", "baseline", "tree", "--zstd-level", "--out")
def reproduce_content(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild into a new tree and compare its content with a baseline."""
    level = MAX_ZSTD_LEVEL if args.zstd_level is None else args.zstd_level
    comparison_df = reproduce.reproduce_content(
        spark, args.source, args.baseline, args.tree, level
    )
    return _output_results(comparison_df, args.out)


@command("source", "manifest", "tree", "--out")
def reproduce_bytes(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild into a new tree and compare each file with the manifest of an ordered conversion."""
    comparison_df = reproduce.reproduce_bytes(
        spark, args.source, args.manifest, args.tree
    )
    return _output_results(comparison_df, args.out)


@command("source", "folder", *CONVERT_OPTIONS)
def release(spark: SparkSession, args: Namespace) -> bool:
    """Convert and validate the tables, then publish those that pass with a verified manifest."""
    options = _conversion_options(args, force=args.force)
    return _output_check_results(
        release_dataset(spark, args.source, args.folder, options), "passed"
    )


@command("source", "folder")
def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Incrementally load new export files and quarantine corrupt ones."""
    return _output_results(
        ingest_export_files(spark, args.source, args.folder).groupBy("outcome").count()
    )


@command("source", "tree")
def upsert(spark: SparkSession, args: Namespace) -> bool:
    """Upsert re-scraped records into the tree's tender listings."""
    scrape = Scrape(spark, args.source)
    table = open_table(spark, args.tree, TENDERS.name)
    log.info(
        "rewrote %s",
        upsert_listings(table, scrape.table("tender_rescrapes"), scrape.dictionary),
    )
    return True


@command("source", "tree", "table", "--min-needle-length", "--out")
def retag(spark: SparkSession, args: Namespace) -> bool:
    """Retag a stored table using the state dictionary in the source folder."""
    dictionary = Scrape(spark, args.source).dictionary.without_needles_below(
        args.min_needle_length
    )
    return _output_results(
        retag_table(open_table(spark, args.tree, args.table), dictionary), args.out
    )


@command("tree", "table", "key", "column", "--kind")
def add_column(spark: SparkSession, args: Namespace) -> bool:
    """Extract a JSON field into a new top-level column of a stored detail table."""
    field = JsonField(args.key, args.column, args.kind)
    add_json_columns(open_table(spark, args.tree, args.table), [field])
    return True


@command("tree", "newer_tree", "table", "--out")
def diff(spark: SparkSession, args: Namespace) -> bool:
    """Report which partitions of a table differ between two releases."""
    old, new = (
        open_table(spark, tree, args.table) for tree in (args.tree, args.newer_tree)
    )
    diff_df = compare_partitions(
        old.read_all_columns(), new.read_all_columns(), old.label_column
    )
    return _output_results(diff_df, args.out)


@command("tree", "--table", *FILTERS, "--allow-incomplete", "--out")
def explore(spark: SparkSession, args: Namespace) -> bool:
    """Filter a stored table by state, year range and sector."""
    table = open_table(spark, args.tree, args.table, args.allow_incomplete)
    year_range = (args.first_year, args.last_year)
    filtered_df = filter_table(
        table, args.state, *year_range, args.sector, args.sector_column
    )
    return _output_results(filtered_df, args.out)


@command("tree", "statement", "--allow-incomplete", "--out")
def sql(spark: SparkSession, args: Namespace) -> bool:
    """Run an ad hoc SQL query against a tree."""
    return _output_results(
        run_sql(spark, args.tree, args.statement, args.allow_incomplete), args.out
    )


@command("report", "source", *FILTERS, "--allow-incomplete", "--out")
def report(spark: SparkSession, args: Namespace) -> bool:
    """Run a report on a scrape. Analysis reports also accept a converted tree and filters."""
    report_fn = REPORTS[args.report]
    scope = _scope(args.source, args)
    if report_fn in ANALYSES:
        return _output_results(run_report(spark, scope, report_fn), args.out)
    if scope != Scope(args.source):
        raise ValueError(f"{args.report} works on a whole scrape and takes no filter")
    return _output_results(report_fn(spark, args.source), args.out)


@command("tree", "folder", *FILTERS, "--allow-incomplete", "--out")
def audit_buyers(spark: SparkSession, args: Namespace) -> bool:
    """Save the main audits' findings for a state, year range and sector, and summarize by buyer."""
    return _output_results(
        summarize_findings_by_buyer(spark, _scope(args.tree, args), args.folder),
        args.out,
    )


@command("job", "source", "inbox", "folder", "--every", "--retention-minutes")
def stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job on an inbox folder, using the state dictionary in the source folder."""
    dictionary = Scrape(spark, args.source).dictionary
    retention = timedelta(minutes=args.retention_minutes)
    job = STREAM_JOBS[args.job](
        Location.of(spark, args.folder), dictionary, retention=retention
    )
    if args.every:
        job.start(args.inbox, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.inbox)
    return True


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bidlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return 0 if args.run(spark or build_session(), args) else 1
    except (CheckFailed, AnalysisException, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
