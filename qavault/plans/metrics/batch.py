"""Scheduled batch job that writes the metrics tables.

The job reads the exports because the vault does not store an answer's parent question or the dates
of votes and badges.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from qavault.plans.metrics import groups, profiles
from qavault.runtime import parallel_map
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import Snapshot, Warehouse

METRICS: dict[str, Callable[[SiteTables], DataFrame]] = {
    "user_engagement_metrics": lambda site: profiles.user_engagement_metrics(
        site.users, site.posts, site.comments, site.votes, site.badges
    ),
    "post_metrics": lambda site: profiles.post_metrics(
        site.posts, site.comments, site.votes, site.post_links
    ),
    "tag_metrics": lambda site: groups.tag_metrics(site.posts),
    "badge_metrics": lambda site: groups.badge_metrics(site.badges, site.users),
    "comment_metrics": lambda site: groups.comment_metrics(site.comments),
    "vote_metrics": lambda site: groups.vote_metrics(site.votes),
}


def store_metrics(
    site: SiteTables, target: Warehouse, names: Iterable[str] = METRICS
) -> Snapshot:
    """Atomically overwrite the named metrics tables and return the resulting snapshot."""
    with target.transaction() as txn:
        parallel_map(
            target.spark, lambda name: txn.replace(name, METRICS[name](site)), names
        )
    return txn
