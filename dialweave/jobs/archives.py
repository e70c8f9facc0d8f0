"""Jobs that transform pair records and list records. They can be chained, using one job's output as the next input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from dialweave.functions.lists import PAGE_COLUMN
from dialweave.jobs.run import Run
from dialweave.plans import archives as plan
from dialweave.scratch import checkpoint
from dialweave.sinks.folders import write_table
from dialweave.sources.archives import explode_list_entries


def pair_table_merge(run: Run, pairs: str, output: str) -> None:
    """Merge three- or four-column pair tables into one, summing their counts and periods."""
    merged_df = plan.merge_pairs(plan.select_valid_pairs(run.pairs(pairs, summed=True)))
    run.pass_on(merged_df, output, ["owner", "peer"])


def ranked_peer_lists(run: Run, pairs: str, output: str) -> None:
    """Aggregate each folder's pair records into one ranked peer list per key."""
    list_settings = run.settings.lists
    pairs_df = run.pairs(pairs, list_settings.rank_by, summed=True)
    ranked_df = plan.build_peer_lists(
        pairs_df, list_settings.optional_limit, list_settings.rank_by
    )
    run.pass_on(ranked_df.drop("members", "total"), output, ["owner"])
    _record_dropped_keys(run, pairs_df.filter("complete"), "owner")


def stored_graph_ranking(run: Run, table: str, output: str) -> None:
    """Export the monthly update's pair table as pair records (pairs/) and as one ranked list per owner (lists/)."""
    list_settings = run.settings.lists
    pairs_df = checkpoint(plan.open_pair_table(run.spark, table).read())
    run.pass_on(
        run.count(pairs_df, pairs=lit(True)), f"{output}/pairs", ["owner", "peer"]
    )
    lists_df = plan.build_owner_lists(
        pairs_df, list_settings.optional_limit, list_settings.rank_by
    )
    is_first_page = (
        col(PAGE_COLUMN) == 0 if PAGE_COLUMN in lists_df.columns else lit(True)
    )
    run.pass_on(
        run.count(lists_df, listed_owners=is_first_page), f"{output}/lists", ["owner"]
    )


def inverted_peer_lists(run: Run, lists: str, output: str) -> None:
    """Build an inverted index per folder, mapping each member to a ranked list of the keys that reference it."""
    lists_df = run.lists(lists)
    inverted_df = plan.invert_lists(lists_df, run.settings.lists.optional_limit)
    run.pass_on(inverted_df.drop("members", "total"), output, ["member"])
    entries_df = explode_list_entries(lists_df, summed=True)
    run.note(bad_entries=entries_df.filter(isnull("calls")).count())
    _record_dropped_keys(run, entries_df, "member")


def list_degrees(run: Run, lists: str, output: str) -> None:
    """Write each list's owner and number of entries."""
    run.pass_on(plan.list_degrees(run.lists(lists)).select("owner", "entries"), output)


def list_entry_decode(run: Run, lists: str, output: str) -> None:
    """Convert text lists into a typed table with one row per entry."""
    write_table(plan.decode_lists(run.lists(lists, with_numbers=True)), output)


def list_entry_encode(run: Run, entries: str, output: str) -> None:
    """Convert a typed table of entries back into text lists."""
    run.pass_on(
        plan.encode_lists(run.spark.read.parquet(entries)).select("owner", "list_text"),
        output,
    )


def _record_dropped_keys(run: Run, rows: DataFrame, key: str) -> None:
    limit = run.settings.lists.optional_limit
    dropped_count = (
        0
        if limit is None
        else rows.groupBy("folder", key).count().filter(col("count") > limit).count()
    )
    run.note(dropped_keys=dropped_count)
