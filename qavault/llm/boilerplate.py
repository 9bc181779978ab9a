"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from qavault.functions.columns import ColumnOrName, as_column
from qavault.operators.skew import join_parent
from qavault.runtime import materialize, temporary_path

_PADDING = " \t\r\f\v"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def remove_boilerplate(
    docs: DataFrame,
    host: ColumnOrName = "source",
    max_share: float = 0.02,
    min_pages: int = 4,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add a ``lines_removed`` count.

    A line is boilerplate for a host if it appears on more than ``max_share`` of the host's pages
    and on at least ``min_pages``; without that minimum a small host would lose every line. Pages
    with identical text on the same host count once. A heavily duplicated article is therefore left
    for document deduplication, which keeps one copy, instead of being stripped from every copy.

    Lines are split on ``\\n`` and compared by a 64-bit hash of their trimmed text. Blank lines and
    line order are preserved. No rows are dropped: a page containing only boilerplate becomes
    empty, and null text stays null. Rows with a null host are treated as a single host.
    """
    site_hash = xxhash64(as_column(host)).alias("site")
    boilerplate = _find_boilerplate_lines(
        docs.select(site_hash, "text"), max_share, min_pages
    )
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    pages = join_parent(
        docs.select(site_hash, struct("*").alias("page")), boilerplate, "site", "left"
    )
    pages = pages.select("page", "boilerplate", split("page.text", "\n").alias("lines"))
    matched_hashes = array_intersect(transform("lines", _line_key), "boilerplate")
    pages = pages.select("page", "lines", matched_hashes.alias("present"))
    content_lines = F.filter(
        "lines", lambda line: ~array_contains("present", _line_key(line))
    )
    pages = pages.select(
        "page", "lines", when(size("present") > 0, content_lines).alias("kept")
    )
    removed_count = when(
        col("kept").isNotNull(), size("lines") - size("kept")
    ).otherwise(0)
    page = col("page").withField(
        "text", coalesce(array_join("kept", "\n"), "page.text")
    )
    page = page.withField("lines_removed", removed_count.cast("bigint"))
    return pages.select(page.alias("page")).select("page.*")


def _line_key(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_PADDING)))


def _find_boilerplate_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the ``boilerplate`` line hashes for each ``site`` that has any.

    Only hashes are shuffled, with map-side partial aggregation. Regardless of a site's size, its
    array has at most ``1 / max_share`` times its average number of lines per page.
    """
    text = coalesce("text", lit(""))
    # Add a blank line to every page so that its count equals the site's total page count.
    blank_hash = _line_key(lit(""))
    line_hashes = array_union(
        transform(split(text, "\n"), _line_key), array(blank_hash)
    )
    distinct_pages = pages.select(
        "site", xxhash64(text), line_hashes.alias("keys")
    ).distinct()
    lines = distinct_pages.select("site", explode("keys").alias("line"))
    line_counts = lines.groupBy("site", "line").count()
    with temporary_path(pages.sparkSession, "lines") as temp_dir:
        frequent_lines = materialize(
            line_counts.filter(col("count") >= min_pages), temp_dir
        )
        page_totals = frequent_lines.filter(col("line") == blank_hash).selectExpr(
            "site", "count AS total"
        )
        candidates = join_parent(
            frequent_lines.filter(col("line") != blank_hash), page_totals, "site"
        )
        boilerplate = candidates.filter(col("count") / col("total") > max_share)
        return materialize(
            boilerplate.groupBy("site").agg(collect_list("line").alias("boilerplate"))
        )
