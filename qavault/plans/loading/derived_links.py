"""Load links that a full refresh skips by default. Each job modifies only its own table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from qavault.functions.dates import moment
from qavault.functions.tags import tag_names
from qavault.model.exports import COMMENTS, POSTS
from qavault.model.site import (
    HUB_POST,
    HUB_TAG,
    LINK_POST_TAG,
    LINK_USER_COMMENT,
    SAT_POST,
    SAT_TAG,
)
from qavault.model.vault import Feed
from qavault.operators.skew import join_parent
from qavault.operators.vault import build_link_rows
from qavault.plans.loading.readback import business_keys
from qavault.plans.loading.refresh import load_feeds
from qavault.runtime import materialize, temporary_path
from qavault.sources.warehouse import Warehouse


def link_posts_to_tags(warehouse: Warehouse, load_date: datetime) -> None:
    """Populate ``link_post_tag`` from the tag lists of the stored posts.

    An unmatched tag name produces no link; a name shared by two stored tags produces two.
    """
    with temporary_path(
        warehouse.spark, "tags"
    ) as temp_dir, warehouse.transaction() as txn:
        posts = (
            txn.read(SAT_POST.name)
            .filter("tags != ''")
            .select(HUB_POST.hash_key, "tags")
        )
        post_tags = posts.join(business_keys(txn, HUB_POST), HUB_POST.hash_key).select(
            HUB_POST.business_key, explode(tag_names("tags")).alias("tagname")
        )
        tags = txn.read(SAT_TAG.name).join(
            business_keys(txn, HUB_TAG), HUB_TAG.hash_key
        )
        # Materialize, as the planner overestimates join output size and would not broadcast it.
        tags = materialize(tags.select("tagname", HUB_TAG.business_key), temp_dir)
        key_pairs = join_parent(post_tags, tags, "tagname")
        links = build_link_rows(
            LINK_POST_TAG, key_pairs, moment(load_date), lit(POSTS.file_name)
        )
        txn.replace(LINK_POST_TAG.name, links)


def link_comments_to_authors(
    warehouse: Warehouse, comments: DataFrame, load_date: datetime
) -> None:
    """Populate ``link_user_comment`` for the stored users and comments.

    Author IDs are read from the ``comments`` export because the vault does not store them.
    """
    feed = Feed(COMMENTS.file_name, links=(LINK_USER_COMMENT,))
    load_feeds(warehouse, {feed: [comments]}, load_date)
