"""Jobs that analyze devices and MAC addresses."""

from __future__ import annotations

from dialweave.jobs.run import Run
from dialweave.plans import devices as plan
from dialweave.scratch import checkpoint
from dialweave.sources.key_lists import parse_watched_macs


def subscriber_device_counts(run: Run, visits: str, output: str) -> None:
    """Count visits per subscriber and device, and write them as pair records."""
    run.write(
        plan.device_counts(run.visits(visits, "subscriber", "device_id")),
        output,
        ["subscriber", "device_id"],
    )


def subscriber_mac_pairs(run: Run, visits: str, output: str) -> None:
    """List the distinct MAC addresses in each subscriber's URLs and referrers."""
    run.write(
        plan.mac_pairs(run.visits(visits, "subscriber")), output, ["subscriber", "mac"]
    )


def mac_watchlist_hits(run: Run, visits: str, watch_list: str, output: str) -> None:
    """Write the subscriber, MAC address and visit id for every visit whose URL contains a watchlisted MAC address."""
    hits_df = plan.filter_watched_visits(
        run.visits(visits, "subscriber", "url"),
        parse_watched_macs(run.lines(watch_list)),
        "visit_id",
    )
    run.write(hits_df.select("subscriber", "mac", "visit_id"), output)


def subscriber_device_profile(run: Run, visits: str, output: str) -> None:
    """Write each subscriber's device profile (profiles/) and the underlying pairs (device_counts/ and mac_pairs/)."""
    visits_df = run.visits(visits, "subscriber")
    mac_pairs_df = checkpoint(plan.mac_pairs(visits_df))
    run.write(
        plan.device_counts(visits_df),
        f"{output}/device_counts",
        ["subscriber", "device_id"],
    )
    run.write(mac_pairs_df, f"{output}/mac_pairs", ["subscriber", "mac"])
    run.write(
        plan.build_device_profiles(visits_df, mac_pairs_df),
        f"{output}/profiles",
        ["subscriber"],
    )
