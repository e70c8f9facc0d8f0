"""Jobs that load and query the persisted keyed table."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from dialweave.jobs.run import Run
from dialweave.plans import cells
from dialweave.plans import keyed as plan
from dialweave.scratch import checkpoint, materialize_table
from dialweave.sinks.folders import write_table
from dialweave.sinks.merged_files import merge_new_files
from dialweave.sources.key_lists import (
    parse_digest_requests,
    parse_scan_requests,
    parse_tagged_requests,
)


def keyed_table_upsert(run: Run, puts: str, output: str, compact: bool = False) -> None:
    """Upsert a batch of puts into the keyed table, creating it if needed. Each file is merged only once.

    If ``compact`` is set, the whole table is then rewritten without superseded versions to minimize read cost.
    """
    table = plan.open_keyed_table(run.spark, output, run.settings.keys)
    new_file_count = merge_new_files(
        table, puts, lambda only_files: plan.to_versions(run.puts(puts, only_files))
    )
    if compact:
        table.compact()
    run.note(
        merged=new_file_count > 0,
        new_files=new_file_count,
        unused_folders=table.unused_folders(),
    )


def presplit_table_serving(
    run: Run, puts: str, keys: str, table_output: str, output: str
) -> None:
    """Rebuild the keyed table from a backlog of puts, looking up the requested digests after each batch.

    The first batch determines the key ranges. Results (load_1/ and so on) contain key, range, found and value.
    """
    key_settings = run.settings.keys
    table = plan.open_keyed_table(run.spark, table_output, key_settings)
    batches = plan.split_into_equal_loads(
        materialize_table(run.puts(puts), "puts")[0], key_settings.loads
    )
    for load_no, results_df in enumerate(
        plan.load_and_look_up(table, batches, parse_digest_requests(run.lines(keys))), 1
    ):
        observed_df = run.count(
            results_df, **{f"hits_after_load_{load_no}": col("found")}
        )
        run.write(
            observed_df.drop("load_no"), f"{output}/load_{load_no}", ["lookup_key"]
        )
    run.note(ranges=len(table.split_keys()) + 1, unused_folders=table.unused_folders())


def keyed_table_scan(run: Run, table: str, keys: str, output: str) -> None:
    """Write the key and value of every stored row that matches a requested key."""
    run.write(
        plan.scan_requested_keys(
            parse_scan_requests(run.lines(keys)),
            plan.open_keyed_table(run.spark, table),
        ),
        output,
        ["row_key"],
    )


def digest_lookup_all(
    run: Run, table: str, keys: str, output: str, value_column: str = "cell_value"
) -> None:
    """Look up every requested digest, preserving its input format and writing an empty value for a miss."""
    results_df = plan.look_up(
        parse_digest_requests(run.lines(keys)),
        plan.open_keyed_table(run.spark, table),
        value_column,
    )
    observed_df = run.count(results_df, hits=col("found"), misses=~col("found"))
    run.write(observed_df.select("requested", "cell_value"), output, ["requested"])


def digest_lookup_hits(
    run: Run, table: str, keys: str, output: str, value_column: str = "cell_value"
) -> None:
    """Look up the requested digests and write only the hits, preserving each digest's input format."""
    hits_df = plan.look_up_hits(
        parse_digest_requests(run.lines(keys)),
        plan.open_keyed_table(run.spark, table),
        value_column,
    )
    run.write(
        run.count(hits_df, hits=lit(True)).select("requested", "cell_value"),
        output,
        ["requested"],
    )


def digest_lookup_split(
    run: Run, table: str, keys: str, hits_output: str, misses_output: str
) -> None:
    """Look up tagged digests, writing hits (with their value) and misses (with their tag) to separate outputs."""
    is_hit = col("outcome") == plan.HIT
    results_df = plan.look_up_hits_and_misses(
        parse_tagged_requests(run.lines(keys)), plan.open_keyed_table(run.spark, table)
    )
    results_df = checkpoint(run.count(results_df, hits=is_hit, misses=~is_hit))
    run.write(results_df.filter(is_hit).drop("outcome"), hits_output, ["lookup_key"])
    run.write(results_df.filter(~is_hit).drop("outcome"), misses_output, ["lookup_key"])


def keyed_column_load(run: Run, customers: str, output: str) -> None:
    """Upsert new customer files into a five-column keyed table. Cells absent from the input are left unchanged."""
    table = cells.open_cell_table(run.spark, output, run.settings.keys)
    new_file_count = merge_new_files(
        table,
        customers,
        lambda only_files: cells.to_cells(
            run.customers(customers, only_files=only_files)
        ),
    )
    run.note(new_files=new_file_count)


def keyed_column_lookup(
    run: Run, table: str, keys: str, output: str, value_column: str = "number"
) -> None:
    """Look up one customer column (name, age, number, flag or opened) for every requested identity key."""
    results_df = cells.look_up_cells(
        run.lines(keys).select("line"),
        cells.open_cell_table(run.spark, table),
        [value_column],
    )
    outcome_conditions = {
        outcome: col("outcome") == outcome
        for outcome in (cells.HIT, cells.NO_CELL, cells.NO_ROW)
    }
    run.write(
        run.count(results_df, **outcome_conditions).select("lookup_key", "cell_value"),
        output,
        ["lookup_key"],
    )


def salted_row_keys(run: Run, puts: str, output: str) -> None:
    """Add a salted key to each put, and write the rows partitioned by bucket and sorted by salted key."""
    salted_df = checkpoint(
        plan.with_salted_key(run.puts(puts), run.settings.keys.buckets)
    )
    write_table(salted_df.orderBy("bucket_no", "salted_key"), output, ["bucket_no"])
