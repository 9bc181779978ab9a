"""Jobs that each load a directory of Parquet tables into a new vault in shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qavault.model.exports import EXPORT_DATE
from qavault.model.site import (
    BADGE_FEED,
    COMMENT_FEED,
    LINK_POST_TAG,
    LINK_USER_COMMENT,
    POST_FEED,
    TAG_FEED,
    USER_FEED,
)
from qavault.plans.loading.declared import load_declared
from qavault.plans.loading.derived_links import (
    link_comments_to_authors,
    link_posts_to_tags,
)
from qavault.plans.loading.refresh import (
    load_exports,
    locate_exports,
    build_scratch_vault,
)
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import open_warehouse

ORDER_DECLARATIONS = (
    {
        "entity": "customer",
        "source": "customer",
        "key": "c_custkey",
        "satellite": False,
    },
    {
        "entity": "order",
        "source": "orders",
        "key": "o_orderkey",
        "links": [{"name": "link_order_customer", "keys": ["o_orderkey", "o_custkey"]}],
    },
)
