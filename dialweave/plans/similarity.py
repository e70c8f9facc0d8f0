"""Find the numbers whose recent contacts are most similar to a subject's historical contacts.

Low-degree contacts are more informative, so each shared contact adds ``1 / weight[degree]`` to the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    format_string,
    get,
    length,
    lit,
    ltrim,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    when,
)

from dialweave.functions.lists import format_entry, concat_ordered
from dialweave.operators.columns import with_columns_no_pushdown
from dialweave.operators.graph.adjacency import compute_degrees
from dialweave.operators.groups import aggregate_small_groups, top_n_per_key
from dialweave.operators.lookup import LookupTable
from dialweave.operators.pairs import symmetrize_pairs
from dialweave.plans.calls import PeriodSplit, to_undirected_calls
from dialweave.plans.subjects import expand_first_hop
from dialweave.scratch import checkpoint
from dialweave.settings import SIZE_LIMIT, Reports
from dialweave.sources.archives import explode_list_entries
from dialweave.sources.subjects import get_subject_cases, get_subject_numbers

# Round scores before ranking so that floating-point summation order cannot affect the rank.
_RANKING_DECIMALS = 6


def find_similar_from_calls(
    calls: PeriodSplit,
    requests: DataFrame,
    weights: DataFrame,
    limit: int = SIZE_LIMIT,
    settings: Reports = Reports(),
) -> DataFrame:
    """Return each subject's top candidates, with its ``caseid`` and a zero-based ``label_no``."""
    history, recent = _build_contact_lookups(calls, limit)
    top_candidates = select_top_candidates(
        history,
        recent,
        get_subject_cases(requests),
        _build_degree_gains(weights, limit),
        settings,
        mutual=True,
    )
    return top_candidates.select(
        "subject",
        "candidate",
        "caseid",
        "overlap",
        "score",
        (col("place") - 1).alias("label_no"),
    )


def find_similar_from_lists(
    lists: DataFrame,
    requests: DataFrame,
    weights: DataFrame,
    limit: int = SIZE_LIMIT,
    settings: Reports = Reports(),
) -> DataFrame:
    """Return each subject's ``ranking`` as ``candidate:overlap:score|`` entries, treating the highest period as recent."""
    entries = explode_list_entries(lists).select(
        _is_recent(lists).alias("recent"), col("owner").alias("number"), "member"
    )
    contacts = _collect_contact_arrays(
        entries.distinct().withColumnRenamed("member", "contact"), limit, "recent"
    )
    is_recent = col("recent")
    contact_lookup = LookupTable(
        contacts.filter(~is_recent | (size("contacts") >= settings.min_overlap)),
        "number",
    )
    history = contact_lookup.part(~is_recent, "contacts")
    recent = contact_lookup.part(is_recent, "contacts")
    top_candidates = select_top_candidates(
        history,
        recent,
        get_subject_numbers(requests),
        _build_degree_gains(weights, limit),
        settings,
    )
    entry = format_entry(
        col("candidate"), col("overlap"), format_string("%.2f", "score")
    )
    return top_candidates.groupBy("subject").agg(
        concat_ordered(entry, col("place")).alias("ranking")
    )


def select_top_candidates(
    history: LookupTable,
    recent: LookupTable,
    subjects: DataFrame,
    gains: Column,
    settings: Reports,
    mutual: bool = False,
) -> DataFrame:
    """Return ``subjects`` with their top candidates: ``candidate``, ``overlap``, ``score`` and a one-based ``place``.

    ``history`` and ``recent`` map each ``number`` to its size-limited ``contacts``; ``gains`` is an array indexed by
    degree. Candidates are the subject's two-hop neighbors in ``history``, so the work per subject is bounded by the
    square of the size limit regardless of a contact's degree.

    If contacts are ``mutual``, ``history`` must also provide each number's recent contacts (``lately``) and a
    ``recent_hub`` flag. These prune most candidates before the subject's contacts are replicated to each of them.
    """
    active_lookup = recent.part(size("contacts") >= settings.min_overlap, "contacts")
    profiles = _build_subject_profiles(
        history, subjects, gains, settings.min_overlap if mutual else None
    )
    profiles = active_lookup.staged(
        profiles.filter(size("known") >= settings.min_overlap)
    )
    candidates = profiles.withColumn("candidate", explode("reached")).drop("reached")
    overlaps = with_columns_no_pushdown(
        active_lookup.attach(candidates, "candidate"),
        shared=array_intersect(map_keys("known"), "contacts"),
    )
    scored = overlaps.filter(size("shared") >= settings.min_overlap).select(
        *subjects.columns,
        "candidate",
        size("shared").cast("bigint").alias("overlap"),
        aggregate(
            "shared", lit(0.0), lambda acc, contact: acc + col("known")[contact]
        ).alias("score"),
    )
    order_by = [F.round("score", _RANKING_DECIMALS).desc(), asc("candidate")]
    return top_n_per_key(
        scored.filter(col("score") > 0), ["subject"], order_by, settings.similar_numbers
    )


def _build_subject_profiles(
    history: LookupTable, subjects: DataFrame, gains: Column, min_overlap: int | None
) -> DataFrame:
    """Build each subject's contact-to-gain map (``known``) and array of two-hop neighbors (``reached``).

    If ``min_overlap`` is set, prune neighbors whose recent contacts cannot include that many of the subject's contacts.
    """
    gain = coalesce(get(gains, size("contacts")), lit(0.0))
    contact_gains = map_from_entries(
        sort_array(collect_list(struct("contact", gain)))
    ).alias("known")
    two_hop_neighbors = array_remove(
        array_distinct(flatten(collect_list("contacts"))), col("subject")
    ).alias("reached")
    by_subject = (
        expand_first_hop(history, subjects)
        .repartition("subject")
        .groupBy(*subjects.columns)
    )
    if min_overlap is None:
        return by_subject.agg(contact_gains, two_hop_neighbors)
    # Hubs have no contact list, so assume each one is a recent contact of every candidate.
    required_overlap = (min_overlap - count_if("recent_hub")).cast("int")
    recent_contacts = sort_array(flatten(collect_list("lately")))
    profiles = by_subject.agg(
        contact_gains,
        two_hop_neighbors,
        recent_contacts.alias("met"),
        required_overlap.alias("needed"),
    )
    eligible_neighbors = array_intersect(
        "reached", _filter_by_min_occurrences(col("met"), col("needed"))
    )
    candidates = when(col("needed") > 0, eligible_neighbors).otherwise(col("reached"))
    return profiles.select(*subjects.columns, "known", candidates.alias("reached"))


def _filter_by_min_occurrences(sorted_array: Column, min_count: Column) -> Column:
    """Filter a sorted array to the values that occur at least ``min_count`` times."""
    return F.filter(
        sorted_array, lambda value, idx: value == get(sorted_array, idx + min_count - 1)
    )


def _build_contact_lookups(
    calls: PeriodSplit, limit: int
) -> tuple[LookupTable, LookupTable]:
    """Build the historical and recent lookups. Both stay partitioned by number, so they join without a shuffle."""
    history_edges, recent_edges = (
        to_undirected_calls(records).select("low", "high").distinct()
        for records in calls
    )
    recent_edges = checkpoint(recent_edges)
    recent = LookupTable.in_place(
        _collect_contact_arrays(
            symmetrize_pairs(recent_edges, "number", "contact"), limit
        ),
        "number",
    )
    hubs = (
        compute_degrees(recent_edges)
        .filter(col("degree") > limit)
        .select("node", lit(True))
        .toDF("number", "recent_hub")
    )
    # Both tables grow with call volume. The merge hints stop Spark from broadcasting them based on a size estimate.
    history = (
        _collect_contact_arrays(
            symmetrize_pairs(history_edges, "number", "contact"), limit
        )
        .join(
            recent.table.withColumnRenamed("contacts", "lately").hint("merge"),
            "number",
            "left",
        )
        .join(hubs.hint("merge"), "number", "left")
    )
    return LookupTable.in_place(history, "number"), recent


def _collect_contact_arrays(
    pairs: DataFrame, limit: int, *extra_keys: str
) -> DataFrame:
    return aggregate_small_groups(
        pairs, ["number", *extra_keys], limit, collect_list("contact").alias("contacts")
    )


def _is_recent(lists: DataFrame) -> Column:
    """Flag lines in the highest numeric period. Digit strings are compared by length first to support any size."""
    digits = when(col("period").rlike(r"\A[0-9]+\z"), ltrim("period", lit("0")))
    (latest_period,) = lists.agg(
        F.max(struct(length(digits), digits.alias("digits")))["digits"]
    ).first()
    return coalesce(digits == lit(latest_period), lit(False))


def _build_degree_gains(weights: DataFrame, limit: int) -> Column:
    """Build an array of score contributions indexed by degree. Only weights up to the maximum degree, ``limit``, are read."""
    valid_weights = weights.filter(
        col("idx").between(0, limit) & (col("weight") > 0)
    ).select("idx", "weight")
    gains = {idx: 1 / weight for idx, weight in valid_weights.collect()}
    return lit([gains.get(degree, 0.0) for degree in range(max(gains, default=0) + 1)])
