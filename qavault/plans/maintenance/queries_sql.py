"""DuckDB SQL for the expected results of ``queries``, computed from the raw tables."""

from qavault.functions.duckdb_sql import clean_text, hash_hex, known
from qavault.model.exports import NUMBER, TEXT, Field
from qavault.model.site import FEEDS, POST_FEED, USER_FEED, VAULT_TABLES
from qavault.model.vault import Feed, VaultTable
from qavault.sources.vault_dump import DUMP_TABLES


def _stored(table: VaultTable) -> str:
    return f"(FROM {DUMP_TABLES[type(table)]} WHERE table_name = '{table.name}')"


def _null_violation_sql(table: VaultTable) -> str:
    return " OR ".join(
        f"{field.name} IS NULL" for field in table.columns if not field.nullable
    )


def _repair_outcomes_sql(table: VaultTable) -> str:
    fk_violations = [
        f"{column} NOT IN (SELECT {hub.hash_key} FROM {_stored(hub)} WHERE NOT ({_null_violation_sql(hub)}))"
        for column, hub in table.foreign_keys.items()
    ]
    length_violations = [
        f"length({field.name}) > {field.max_length}"
        for field in table.columns
        if field.max_length
    ]
    key_columns = ", ".join(table.primary_key or ["row_id"])
    return f"""
SELECT table_name, row_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_id > min(row_id) OVER (PARTITION BY fault, {key_columns}) THEN 'unique'
            WHEN {" OR ".join(length_violations) or "false"} THEN 'cut' ELSE 'kept' END AS outcome
FROM (SELECT *, CASE WHEN {_null_violation_sql(table)} THEN 'not_null'
                     WHEN {" OR ".join(fk_violations) or "false"} THEN 'foreign_key' END AS fault
      FROM {_stored(table)})"""


REPAIR_OUTCOMES = "\nUNION ALL".join(map(_repair_outcomes_sql, VAULT_TABLES))


def _reload_row_counts_sql(table: VaultTable) -> str:
    export_tables = {feed.hub: feed.export.table for feed in (USER_FEED, POST_FEED)}
    fk_predicates = [
        f"{column} IN (SELECT {hash_hex('id')} FROM {export_tables[hub]})"
        for column, hub in table.foreign_keys.items()
        if hub in export_tables
    ]
    reloaded_relation = {
        **dict.fromkeys(["hub_user", "sat_user"], "qa_users"),
        **dict.fromkeys(["hub_post", "sat_post"], "qa_posts"),
        "link_post_user": f"qa_posts WHERE {known('owneruserid', 'qa_users')}",
    }.get(table.name, f"{_stored(table)} WHERE {' AND '.join(fk_predicates) or 'true'}")
    return f"""
SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {_stored(table)}) AS rows_before,
       (SELECT count(*) FROM {reloaded_relation}) AS rows_after"""


RELOAD_ROW_COUNTS = "\nUNION ALL".join(map(_reload_row_counts_sql, VAULT_TABLES))


def _export_differences_sql(feed: Feed) -> str:
    def changed_column_sql(field: Field) -> str:
        value = f'e."{field.delivered_header}"'
        value = {
            NUMBER: f"coalesce({value}, 0)",
            TEXT: clean_text(value, field.max_length, feed.export.text_fill),
        }.get(field.type, value)
        is_changed = f's.row_id IS NULL OR {value} IS DISTINCT FROM s."{field.name}"'
        return f"CASE WHEN {is_changed} THEN '{field.name}' END"

    hub = feed.hub
    fields = sorted(feed.satellite.attributes, key=lambda field: field.name)
    return f"""
SELECT '{hub.entity}' AS entity, coalesce(e.id, s.id) AS business_key,
       CASE WHEN s.id IS NULL THEN 'added' WHEN e.id IS NULL THEN 'deleted' ELSE 'changed' END
           AS change,
       if(change = 'changed', concat_ws(',', {", ".join(map(changed_column_sql, fields))}), '')
           AS changed_columns
FROM {feed.export.table} e FULL JOIN (
    SELECT {hub.business_key} AS id, v.*
    FROM {_stored(hub)} h LEFT JOIN {_stored(feed.satellite)} v USING ({hub.hash_key})
    WHERE h.{hub.business_key} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY h.{hub.business_key}
        ORDER BY v.load_date DESC NULLS LAST, v.row_id DESC NULLS LAST) = 1
) s ON e.id = s.id
WHERE change <> 'changed' OR changed_columns <> ''"""


EXPORT_DIFFERENCES = "\nUNION ALL".join(
    _export_differences_sql(feed) for feed in FEEDS if feed.satellite
)
