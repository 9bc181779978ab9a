"""SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The tests compare Spark's results with these queries. They use business keys and the simplest
possible implementation, so they share no logic with the jobs under test.
"""

from qavault.functions.text import MISSING_MARKERS

EXPORT_DATE = "TIMESTAMP '2024-01-01 00:00:00'"

_SPACE = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def present(text: str) -> str:
    """Return SQL that replaces empty strings and missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"(CASE WHEN {text} NOT IN ('', {markers}) THEN {text} END)"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def clean_text(text: str, max_length: int | None = None, fill: str = "") -> str:
    """Return SQL that trims and truncates ``text`` as the vault does, using ``fill`` if missing."""
    expr = strip_whitespace(present(text))
    if max_length is not None:
        expr = f"left({expr}, {max_length})"
    return f"coalesce({expr}, '{fill}')"


def hash_hex(*parts: str) -> str:
    """Return SQL for the hex-encoded hash key of ``parts``."""
    return "sha256(" + " || '_' || ".join(f"({part})::VARCHAR" for part in parts) + ")"


def known(foreign_key: str, table: str) -> str:
    """Return a SQL predicate that checks whether ``foreign_key`` is a non-zero id in ``table``."""
    return f"coalesce({foreign_key} <> 0 AND {foreign_key} IN (SELECT id FROM {table}), false)"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the number of microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def rounded_mean(value: str, unit: int = 1) -> str:
    """Return SQL for the mean of ``value / unit``, rounded half away from zero to two decimals."""
    total = f"sum({value})"
    divisor = f"(count({value})::HUGEINT * {unit})"
    return f"(sign({total}) * ((200 * abs({total}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100"


def versions_subquery(export_table: str, updates_table: str) -> str:
    """Return a subquery of an export and its updates, deduplicated on ``(id, version_date)``."""
    return f"""(
        SELECT * FROM (
            SELECT {EXPORT_DATE} AS version_date, NULL::BIGINT AS update_id, * FROM {export_table}
            UNION ALL BY NAME
            SELECT exported_at AS version_date, * EXCLUDE (exported_at) FROM {updates_table})
        QUALIFY row_number() OVER (
            PARTITION BY id, version_date ORDER BY update_id DESC NULLS LAST) = 1)"""


DISPLAY_NAME = clean_text("displayname", 40, "0")

TAG_MENTIONS = f"""(
    SELECT id AS post_id, trim(entry, '<>') AS tag_name
    FROM (SELECT id, unnest(string_split({clean_text("tags", 250)}, '><')) AS entry FROM qa_posts)
    WHERE entry <> '')"""

TAG_NAMES = (
    f"(SELECT DISTINCT post_id, tag_name FROM {TAG_MENTIONS} WHERE tag_name <> '')"
)
