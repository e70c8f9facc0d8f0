"""Look up the subjects of a request list in the list archive and the call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from dialweave.functions.lists import format_entry, concat_ordered, split_entries
from dialweave.functions.text import parse_count
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.graph.adjacency import (
    compute_degrees,
    find_hubs,
    symmetrize_edges,
    build_adjacency_lists,
    count_common_neighbors,
    remove_hubs,
)
from dialweave.operators.graph.distances import find_nearest_sources
from dialweave.operators.groups import collect_bounded_arrays, first_per_key
from dialweave.operators.lookup import LookupTable, join_lookup
from dialweave.operators.skew import salted_join
from dialweave.plans.calls import build_contact_edges, to_undirected_calls
from dialweave.scratch import checkpoint
from dialweave.settings import SIZE_LIMIT
from dialweave.sources.archives import explode_list_entries
from dialweave.sources.subjects import get_subject_numbers


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add a ``status`` to each line: broken, incomplete, replaced (by a later line for the same number) or kept."""
    is_complete = col("tel").isNotNull() & col("caseid").isNotNull()
    latest_lines = (
        requests.filter(is_complete)
        .groupBy("tel")
        .agg(F.max("line_id").alias("line_id"))
    )
    flagged = requests.join(
        latest_lines.select("line_id", lit(True).alias("holds")), "line_id", "left"
    )
    status = (
        when(col("broken"), "broken")
        .when(~is_complete, "incomplete")
        .when(col("holds"), "kept")
    )
    return flagged.withColumn("status", status.otherwise("replaced")).drop("holds")


def get_stored_lists(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each subject's complete archived lines as ``line_id``, ``period``, ``subject`` and ``peer_list``."""
    lines = lists.filter("complete").select(
        "line_id",
        "period",
        col("owner").alias("subject"),
        col("list_text").alias("peer_list"),
    )
    return join_lookup(lines, get_subject_numbers(requests), "subject", "left_semi")


def get_earliest_lists(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each subject's first list from the lowest-numbered period folder that contains one."""
    lists_with_period = get_stored_lists(lists, requests).withColumn(
        "period_no", parse_count(col("period")).cast("int")
    )
    earliest = first_per_key(
        lists_with_period.dropna(subset="period_no"),
        ["subject"],
        ["period_no", "line_id"],
    )
    return earliest.select("subject", "period_no", "peer_list")


def collect_listed_contacts(lists: DataFrame, limit: int = SIZE_LIMIT) -> DataFrame:
    """Collect the distinct ``contacts`` per ``number`` across all lists, dropping numbers with more than ``limit``."""
    contact_pairs = (
        explode_list_entries(lists)
        .select(col("owner").alias("number"), "member")
        .distinct()
    )
    return collect_bounded_arrays(contact_pairs, "number", "member", limit, "contacts")


def expand_first_hop(contacts: LookupTable, subjects: DataFrame) -> DataFrame:
    """Expand ``subjects`` to one row per direct ``contact`` that has its own ``contacts`` in the lookup table."""
    subject_contacts = contacts.staged(
        subjects.join(contacts.table.withColumnRenamed("number", "subject"), "subject")
    )
    return contacts.attach(
        subject_contacts.select(
            *subjects.columns, explode("contacts").alias("contact")
        ),
        "contact",
    )


def compute_contact_degrees(
    lists: DataFrame, requests: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Return each subject's contacts as ``contact:degree|`` entries."""
    first_hop = expand_first_hop(
        LookupTable(collect_listed_contacts(lists, limit), "number"),
        get_subject_numbers(requests),
    )
    entries = first_hop.select(
        "subject",
        "contact",
        format_entry(col("contact"), size("contacts")).alias("entry"),
    )
    return entries.groupBy("subject").agg(
        count("*").alias("contacts"),
        concat_ordered(col("entry"), col("contact")).alias("contact_degrees"),
    )


def build_second_degree_lists(
    lists: DataFrame, requests: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Concatenate the stored lists of each subject's contacts in ``line_id`` order.

    Lines are kept whole rather than exploded into entries. They are joined to the subjects individually and aggregated
    only once, so the only large group is the output row itself.
    """
    first_hop = checkpoint(
        expand_first_hop(
            LookupTable(collect_listed_contacts(lists, limit), "number"),
            get_subject_numbers(requests),
        )
    )
    lines = lists.select(col("owner").alias("contact"), "line_id", "list_text")
    contact_lines = salted_join(
        first_hop.select("subject", "contact"), lines, "contact"
    )
    parsed_lines = with_columns_no_pushdown(
        contact_lines, items=split_entries(col("list_text"))
    ).filter(size("items") > 0)
    line = struct("line_id", concat(array_join("items", "|"), lit("|")).alias("text"))
    return (
        parsed_lines.select(
            "subject", size("items").alias("entries"), line.alias("line")
        )
        .unionByName(first_hop.select("subject", "contacts"), allowMissingColumns=True)
        .groupBy("subject")
        .agg(
            F.sum("entries").alias("entries"),
            size(array_distinct(flatten(collect_list("contacts"))))
            .cast("bigint")
            .alias("members"),
            array_join(sort_array(collect_list("line"))["text"], "").alias(
                "second_degree"
            ),
        )
    )


def find_two_hop_candidates(
    records: DataFrame, requests: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Find the numbers that share a contact with a subject after removing hubs, with their ``overlap`` count."""
    adjacency = checkpoint(
        build_adjacency_lists(remove_hubs(build_contact_edges(records), limit))
    )
    candidates = count_common_neighbors(
        adjacency, get_subject_numbers(requests).toDF("node")
    )
    return candidates.withColumnsRenamed(
        {"node": "subject", "other": "candidate", "adjacent": "is_contact"}
    )


def build_reach_report(
    records: DataFrame, requests: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Report each subject's case ID and its counts of contacts, hub contacts and two-hop neighbors via non-hubs."""
    subject_requests = requests.filter(col("tel").isNotNull()).select(
        col("tel").alias("node"), "caseid", "line_id"
    )
    dedup_order = [col("caseid").isNull(), desc("line_id")]
    subjects = LookupTable(
        first_per_key(subject_requests, ["node"], dedup_order).drop("line_id"), "node"
    )
    edges = checkpoint(build_contact_edges(records))

    # Expand two-hop walks from the intermediate non-hub node, whose adjacency list is bounded even if the subject is a hub.
    non_hub_adjacency = subjects.staged(
        collect_bounded_arrays(
            symmetrize_edges(edges), "node", "neighbor", limit, "around"
        )
    )
    walks = subjects.matching(
        non_hub_adjacency.select(explode("around").alias("node"), "around")
    )
    walk_counts = (
        walks.select("node", explode("around").alias("end"))
        .groupBy("node", "end")
        .count()
    )
    is_closed_walk = col("end") == col("node")
    reach_counts = walk_counts.groupBy("node").agg(
        F.sum(when(is_closed_walk, col("count"))).alias("non_hubs"),
        count_if(~is_closed_walk).alias("second_degree"),
    )
    report = (
        subjects.table.join(compute_degrees(edges), "node", "left")
        .join(reach_counts, "node", "left")
        .fillna(0)
    )
    return report.select(
        col("node").alias("subject"),
        "caseid",
        col("degree").alias("contacts"),
        (col("degree") - col("non_hubs")).alias("hub_contacts"),
        "second_degree",
    )


def compute_hop_distances(
    records: DataFrame, requests: DataFrame, limit: int = SIZE_LIMIT
) -> DataFrame:
    """Compute each number's hop distance to its nearest subject after removing hubs.

    Every non-hub subject with at least one call is a source, even if it only called hubs or itself.
    """
    pairs = checkpoint(to_undirected_calls(records).select("low", "high").distinct())
    edges = pairs.filter(col("low") != col("high"))
    hubs = find_hubs(edges, limit)
    active_subjects = (
        get_subject_numbers(requests)
        .toDF("node")
        .join(compute_degrees(pairs), "node", "left_semi")
    )
    distances = find_nearest_sources(
        build_adjacency_lists(hubs.missing(edges, "low", "high")),
        hubs.missing(active_subjects),
    )
    return distances.withColumnsRenamed({"node": "number", "source": "nearest_subject"})
