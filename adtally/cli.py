"""Command-line interface. Each job is a subcommand with arguments derived from its function signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from adtally.errors import JobError
from adtally.jobs import (
    area_reports,
    deliveries,
    exports,
    ingest,
    log_reports,
    lookup_check,
    retention,
    suite,
    summaries,
    word_counts,
)
from adtally.plans import catalog
from adtally.session import get_session
from adtally.sources.lookup import read_lookup
from adtally.sources.tables import read_stored, stream_stored
from adtally.sources.text import stream_lines
from adtally.streaming import feeds, reports
from adtally.streaming.runtime import await_queries

BATCH_COMMANDS = {
    "extract": log_reports.extract_advertiser,
    "daily": log_reports.report_days,
    "daily-from-partials": log_reports.report_days_from_partials,
    "rank-days": log_reports.rank_days,
    "period": log_reports.report_period,
    "terminals": log_reports.report_terminals,
    "area-traffic": area_reports.write_area_traffic,
    "area-users": area_reports.write_area_users,
    "merge-areas": area_reports.merge_areas,
    "name-areas": area_reports.name_areas,
    "sort-areas": area_reports.sort_areas,
    "bucket-areas": area_reports.sort_areas_into_buckets,
    "rank-areas": area_reports.rank_areas_by_day,
    "load-feeds": area_reports.store_area_feeds,
    "load-lookup": area_reports.store_area_lookup,
    "check-lookup": lookup_check.check_area_lookup,
    "words": word_counts.count_words,
    "suite": suite.run_report_suite,
    "scan": ingest.write_folder_scan,
    "ingest": ingest.ingest_log,
    "retain": retention.retain_deliveries,
    "archive": retention.archive_log,
    "erase-devices": retention.erase_devices,
    "export-text": exports.export_log_text,
    "export-terminals": exports.split_log_by_terminal,
    "export-advertisers": exports.export_by_advertiser,
    "export-table": exports.export_current_rows,
    "upsert-events": deliveries.upsert_events,
    "update-advertisers": deliveries.update_advertiser_report,
    "publish-areas": deliveries.publish_area_metrics,
    "backfill-areas": deliveries.backfill_from_stored_log,
    "area-sketches": summaries.store_area_sketches,
    "panel": summaries.store_device_panel,
    "query": catalog.run_plan,
}

STREAM_COMMANDS = {
    "stream-extract": feeds.feed_advertiser,
    "stream-events": feeds.feed_distinct_events,
    "stream-clicks": feeds.feed_confirmed_clicks,
    "stream-alerts": feeds.feed_frequency_alerts,
    "stream-daily": reports.keep_daily_report,
    "stream-terminals": reports.keep_terminal_report,
    "stream-areas": reports.keep_area_report,
    "stream-merge-areas": reports.keep_area_merge,
    "stream-words": reports.keep_word_counts,
}

# Readers that load a path argument as a DataFrame, keyed by job parameter name.
BATCH_READERS = dict.fromkeys(
    ["log", "deliveries"], partial(read_stored, table="ad_log")
)
STREAM_READERS = {
    "lines": stream_lines,
    "log": partial(stream_stored, table="ad_log"),
    "traffic": partial(stream_stored, table="area_traffic"),
    "audience": partial(stream_stored, table="area_audience"),
    "entries": read_lookup,
}

LOOKUP_HELP = "the area lookup: text, a zip archive (see --member) or a .parquet table"

ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {"nargs": "+", "help": "text files, folders or path patterns"},
    "pattern": {"help": "a file, folder or path pattern"},
    "lines": {"help": "the folder or pattern in which text files arrive"},
    "log": {"help": "the stored log, as Parquet"},
    "deliveries": {"help": "the stored log rows of one or more deliveries, as Parquet"},
    "traffic": {"help": "the area traffic feed, as Parquet"},
    "audience": {"help": "the area user-count feed, as Parquet"},
    "lookup": {"help": LOOKUP_HELP},
    "entries": {
        "metavar": "lookup",
        "help": "the area lookup: text or a .parquet table",
    },
    "output": {"help": "the folder to write"},
    "table": {"help": "the folder of a table that is kept up to date"},
    "archive": {"help": "the folder of the archived totals"},
    "cutoff": {"help": "the first day whose rows are kept, as yyyyMMdd"},
    "plan": {
        "choices": sorted(catalog.get_plans()),
        "metavar": "plan",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the stored tables"},
    "advertiser": {"help": "the advertiser's exact id"},
    "start": {"help": "the first day, as yyyyMMdd"},
    "end": {"help": "the last day, as yyyyMMdd"},
    "replace": {"action": "store_true", "help": "replace an existing output"},
    "strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "member": {"help": "the name of the lookup inside its zip archive"},
    "empty_names": {
        "action": "store_true",
        "help": "take an id followed by a tab for an empty name",
    },
    "prefix": {"help": "what the names of user-count files start with"},
    "on": {
        "nargs": "+",
        "choices": ["log_date", "area_id"],
        "help": "the columns to merge on",
    },
    "how": {"help": "'inner' drops the rows without a match"},
    "wide": {
        "action": argparse.BooleanOptionalAction,
        "help": "write seven columns, not five",
    },
    "buckets": {"type": int, "help": "the number of buckets"},
    "classes": {
        "type": json.loads,
        "help": 'terminal ids by class, as in {"PC": ["3.1"]}',
    },
    "separator": {"help": "the character between words"},
    "null_as": {"help": "the text to write for a null"},
    "share": {"type": float, "help": "the share of the devices to draw, from 0 to 1"},
    "seed": {"type": int, "help": "which of the possible panels to draw"},
    "grace_days": {"type": int, "help": "how many days after its date a day is closed"},
    "lag_days": {
        "type": int,
        "help": "how many days an impression may precede its click",
    },
    "daily_limit": {
        "type": int,
        "help": "impressions allowed per device, advertiser and day",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 on success, 1 on job failure and 2 on a usage error."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    settings = dict(arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        spark = get_session(f"adtally {command}", settings=settings)
        if command in BATCH_COMMANDS:
            _run_job(BATCH_COMMANDS[command], spark, arguments, BATCH_READERS)
        else:
            await_queries(
                _run_job(STREAM_COMMANDS[command], spark, arguments, STREAM_READERS)
            )
    except (JobError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"adtally {command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping keyword-only job parameters to options and the rest to positionals."""
    parser = argparse.ArgumentParser(
        "adtally", description="Advertising-log analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (BATCH_COMMANDS | STREAM_COMMANDS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **ARGUMENTS[parameter.name],
                )
            elif parameter.annotation is not SparkSession:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _run_job(
    job: Callable, spark: SparkSession, arguments: dict, readers: dict[str, Callable]
) -> Any:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = spark
        elif parameter.annotation is DataFrame:
            arguments[name] = readers[name](spark, arguments[name])
    return job(**arguments)
