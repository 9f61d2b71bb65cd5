"""Command-line interface with one subcommand per job. Exits with 0 on success, 1 on failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from followgraph.functions.records import BRACKETS
from followgraph.jobs import (
    clustering,
    distance_index,
    edge_files,
    maintenance,
    motifs,
    periods,
    ranking,
    renumbering,
    sharding,
    traversal,
)
from followgraph.plans.scratch import scratch_scope
from followgraph.queries.catalog import get_reports
from followgraph.session import get_session
from followgraph.sources import files
from followgraph.sources.sinks import write_table
from followgraph.sources.text import BAD_LINE_POLICIES
from followgraph.streaming import launch

log = logging.getLogger("followgraph")

# A job takes a SparkSession and its own arguments, writes its output, and returns the result DataFrame.
Job = Callable[..., DataFrame]


def write_report(
    spark: SparkSession, report: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a built-in report on a data directory and write the result as a Parquet table."""
    files.require_absent(spark, output_dir)
    return write_table(get_reports()[report](spark, data_dir), output_dir)


COMMANDS: dict[str, Job] = {
    "load-edges": edge_files.load_edges,
    "count-followers": edge_files.count_followers,
    "adjacency-lists": edge_files.write_adjacency_lists,
    "sample-sources": edge_files.write_sampled_sources,
    "renumber-accounts": renumbering.renumber_accounts,
    "shard-graph": sharding.shard_graph,
    "two-hop-paths": motifs.list_two_hop_paths,
    "closing-edges": motifs.count_closing_edges,
    "closed-paths": motifs.count_closed_paths,
    "rank-chains": ranking.rank_chains,
    "continue-pagerank": ranking.continue_pagerank,
    "shortest-paths": traversal.find_shortest_paths,
    "traverse": traversal.traverse,
    "resume-traversal": traversal.resume_traversal,
    "traverse-sample": traversal.traverse_from_sample,
    "index-distances": distance_index.index_distances,
    "pair-distances": distance_index.find_pair_distances,
    "kmeans": clustering.cluster_counts,
    "finish-kmeans": clustering.finish_clustering,
    "cluster-followers": clustering.cluster_followers,
    "merge-events": maintenance.merge_events,
    "upsert-counts": maintenance.upsert_counts,
    "update-distances": maintenance.update_distances,
    "update-periods": periods.update_periods,
    "stream": launch.run_stream,
    "report": write_report,
}

# argparse settings for each job parameter. Parameters with a default become optional flags.
ARGUMENTS: dict[str, dict[str, object]] = {
    "input_dir": {"help": "text file, or folder of text files, to read"},
    "output_dir": {"help": "folder to write the result to"},
    "table_dir": {"help": "folder of the stored table"},
    "index_dir": {"help": "folder of the index of distances"},
    "quarantine_dir": {"help": "folder to write bad lines to"},
    "paths_dir": {"help": "folder to write the open two-hop paths to"},
    "counts_dir": {"help": "folder to write the follower counts to"},
    "sources_dir": {"help": "folder to write the sampled sources to"},
    "lists_dir": {"help": "folder to write the adjacency lists to"},
    "state_dir": {"help": "folder of traversal state files"},
    "centroid_dir": {"help": "folder of centroid files"},
    "data_dir": {"help": "folder of the Parquet tables that reports read"},
    "edge_table": {"help": "Parquet table (src, dst)"},
    "pair_table": {"help": "Parquet table (src, dst) of the pairs to look up"},
    "rank_table": {"help": "Parquet table (id, pr)"},
    "event_table": {"help": "Parquet table of follow events"},
    "prefix": {"help": "iteration i writes its centroids to the folder <prefix>i"},
    "on_bad": {
        "choices": BAD_LINE_POLICIES,
        "help": "what to do on a line that can't be read",
    },
    "strict": {
        "action": "store_true",
        "help": "fail, and write no table, if any line is bad",
    },
    "style": {
        "choices": list(BRACKETS),
        "help": "write lines as a,b or (a,b) or [a,b]",
    },
    "ids_below": {
        "type": int,
        "help": "use only the edges whose ends are both below this id",
    },
    "max_id": {
        "type": int,
        "help": "use only the edges whose ends are both at most this id",
    },
    "k": {"type": int, "help": "number and length of the chains"},
    "source": {"type": int, "help": "account to start from"},
    "shards": {"type": int, "help": "number of shards"},
    "landmarks": {
        "type": int,
        "help": "number of accounts, at most 64, whose distances from all others are stored",
    },
    "exact_hops": {"type": int, "help": "distances up to this one are exact"},
    "rate": {"type": float, "help": "probability with which a line is drawn"},
    "size": {"type": int, "help": "number of drawn lines to keep"},
    "seed": {"type": int, "help": "equal seeds give equal samples"},
    "iterations": {"type": int, "help": "number of iterations"},
    "max_iterations": {"type": int, "help": "greatest number of iterations"},
    "seeds": {"type": float, "nargs": "+", "help": "starting centroids"},
    "job": {"choices": launch.JOB_NAMES, "help": "streaming job to run"},
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "report": {
        "choices": sorted(get_reports()),
        "metavar": "report",
        "help": "one of the reports listed below",
    },
}


class _HelpFormatter(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Help formatter that shows option defaults and preserves line breaks in descriptions."""


def _format_report_list() -> str:
    return "reports:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(report)}"
        for name, report in get_reports().items()
    )


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **ARGUMENTS[parameter.name]
            )
    subparser.add_argument(
        "--export",
        metavar="DIR",
        help="also write the job's result to this new Parquet table",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS``, derived from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="followgraph", description="Analytics for who-follows-whom graphs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_report_list() if job is write_report else None,
            formatter_class=_HelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def _run_job(
    spark: SparkSession,
    job: Job,
    export_dir: str | None,
    job_args: Mapping[str, object],
) -> None:
    if export_dir:
        files.require_absent(spark, export_dir)
    with scratch_scope(spark):
        result = job(spark, **job_args)
        if export_dir:
            write_table(result, export_dir)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected on the command line and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    export_dir = args.pop("export")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_job(
            SparkSession.getActiveSession() or get_session(f"followgraph {name}"),
            COMMANDS[name],
            export_dir,
            args,
        )
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        log.error("%s: %s", name, exc)
        return 1
    except Exception:
        log.exception("%s failed", name)
        return 1
    return 0
