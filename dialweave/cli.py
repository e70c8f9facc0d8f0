"""Command-line interface: ``dialweave <job> --<path> ...`` and ``dialweave query <name> --tables ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from dialweave import files
from dialweave.jobs import JOBS, validate_no_path_overlap, run_job
from dialweave.queries import QUERIES
from dialweave.session import get_or_create_session
from dialweave.settings import Settings
from dialweave.sinks.folders import write_table

OPTION_HELP = {
    "archive": "pair lines from before the first month of calls",
    "broadband": "web requests from home lines",
    "calls": "call records, in yyyyMM folders",
    "codes": "folder of the code lists that the settings name",
    "compact": "afterwards, rewrite the table without its superseded versions",
    "customers": "customer records, in one folder per source",
    "entries": "table written by list_entry_decode",
    "hits_output": "folder for the hits",
    "keys": "requested keys, one per line",
    "lists": "list lines, in one folder per period",
    "logs": "folder with one subfolder per gateway agent",
    "misses_output": "folder for the misses",
    "output": "folder for the result",
    "pairs": "pair lines",
    "puts": "writes to the keyed table",
    "reapply": "also read the folders that were applied before, in case they have grown",
    "records": "tab-separated files",
    "score_only": "apply the model saved in the output instead of training",
    "source": "raw files of one table",
    "subjects": "request list, one JSON object per line",
    "table": "a table that an earlier job has stored",
    "table_output": "folder for the stored table",
    "value_column": "column of the table to answer with",
    "visits": "web requests from phones",
    "watch_list": "hardware addresses, one per line",
    "weights": "one weight per line, the first for degree 0",
}

_log = logging.getLogger("dialweave")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job or query and print its status and counts as a JSON line. Return 0 on success and 1 on failure."""
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        result = {
            "status": "succeeded",
            "counts": _execute(get_or_create_session(command), command, arguments),
        }
    except Exception as error:
        _log.exception("%s failed", command)
        result = {
            "status": "failed",
            "error": f"{type(error).__name__}: {error}".splitlines()[0],
        }
    print(
        json.dumps(
            {
                "job": command,
                "seconds": round(time.monotonic() - start_time, 1),
                **result,
            }
        )
    )
    return 0 if result["status"] == "succeeded" else 1


def _execute(
    spark: SparkSession, command: str, arguments: dict[str, Any]
) -> dict[str, Any]:
    if command == "query":
        query = QUERIES[arguments.pop("name")]
        validate_no_path_overlap(spark, arguments)
        write_table(query(spark, arguments["tables"]), arguments["output"])
        return {"rows": spark.read.parquet(arguments["output"]).count()}
    config_path = arguments.pop("config")
    settings = (
        Settings.from_toml(files.read_text(spark, config_path))
        if config_path
        else Settings()
    )
    return run_job(spark, command, settings, **arguments)


def _parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's function signature."""
    parser = argparse.ArgumentParser(
        prog="dialweave", description="Spark jobs over call, web and customer logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is inspect.Parameter.empty:
                job_parser.add_argument(
                    option,
                    required=True,
                    metavar="PATH",
                    help=OPTION_HELP[parameter.name],
                )
            elif parameter.default is False:
                job_parser.add_argument(
                    option, action="store_true", help=OPTION_HELP[parameter.name]
                )
            else:
                job_parser.add_argument(
                    option, default=parameter.default, help=OPTION_HELP[parameter.name]
                )
        job_parser.add_argument(
            "--config", metavar="TOML", help="settings that differ from the defaults"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a query over the Parquet tables and store its result."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: " + ", ".join(QUERIES)
    )
    query_parser.add_argument("--tables", required=True, metavar="PATH")
    query_parser.add_argument("--output", required=True, metavar="PATH")
    return parser
