"""Jobs that analyze chat account usage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dialweave.jobs.run import Run
from dialweave.plans import accounts as plan
from dialweave.plans import labels
from dialweave.scratch import checkpoint


def subscriber_account_counts(run: Run, visits: str, output: str) -> None:
    """Count occurrences per subscriber and chat account, and write them as pair records."""
    run.write(
        _count_subscriber_accounts(run, visits), output, ["subscriber", "account"]
    )


def broadband_account_counts(run: Run, broadband: str, output: str) -> None:
    """Count occurrences per broadband login and chat account, and write them as pair records."""
    run.write(
        plan.count_login_accounts(run.broadband(broadband), run.settings.accounts),
        output,
        ["login", "account"],
    )


def account_user_lists(run: Run, visits: str, output: str) -> None:
    """Rank each subscriber's accounts (by_subscriber/) and each account's subscribers (by_account/)."""
    counts_df = checkpoint(_count_subscriber_accounts(run, visits))
    limit = run.settings.lists.size_limit
    run.write(
        plan.build_account_lists(counts_df, limit),
        f"{output}/by_subscriber",
        ["subscriber"],
    )
    run.write(
        plan.build_user_lists(counts_df, limit).select("account", "user_list"),
        f"{output}/by_account",
        ["account"],
    )


def shared_account_labels(run: Run, visits: str, subjects: str, output: str) -> None:
    """Write one label for each top co-user of a subject's chat accounts."""
    co_users_df = plan.find_co_users(
        _count_subscriber_accounts(run, visits),
        run.requests(subjects),
        run.settings.lists.size_limit,
    )
    run.write(
        labels.build_account_labels(co_users_df).select("label", "number"),
        output,
        ["label", "number"],
    )


def _count_subscriber_accounts(run: Run, visits: str) -> DataFrame:
    return plan.count_subscriber_accounts(
        run.visits(visits, "subscriber", "host", "referrer"), run.settings.accounts
    )
