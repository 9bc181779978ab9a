"""DuckDB SQL equivalents of the intake jobs in ``queries``."""

from qavault.functions.duckdb_sql import clean_text, present

_RECORDS = """(
    SELECT *, string_split(header_line, ',') AS header,
           list_transform(
               regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM qa_csv_records)"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"


def _header_position_sql(*header_names: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"list_position(header, '{name}')" for name in header_names)
        + ")"
    )


def _field_sql(*header_names: str) -> str:
    return present(f"fields[{_header_position_sql(*header_names)}]")


def _parse_number_sql(expr: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?')
                 THEN try_cast(split_part({expr}, '.', 1) AS BIGINT) END)"""


def _parse_date_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '{_DATE_PATTERN}'), try_cast({expr} AS TIMESTAMP), NULL)"


def _number_with_default_sql(name: str) -> str:
    value_sql = _parse_number_sql(f"coalesce({_field_sql(name)}, '0')")
    return f"CASE WHEN {_header_position_sql(name)} > 0 THEN {value_sql} END AS {name.lower()}"


def _is_malformed_number_sql(name: str) -> str:
    return f"({_field_sql(name)} IS NOT NULL AND {_parse_number_sql(_field_sql(name))} IS NULL)"


def _is_malformed_date_sql(name: str) -> str:
    return f"({_field_sql(name)} IS NOT NULL AND {_parse_date_sql(_field_sql(name))} IS NULL)"


BOUND_COMMENTS = f"""
SELECT record_id, {_field_sql("Id")} AS id, {_field_sql("PostId")} AS postid, {_field_sql("Score")} AS score,
       {_field_sql("Text")} AS text, {_field_sql("CreationDate")} AS creationdate,
       {_field_sql("UserId")} AS userid, {_field_sql("UserDisplayName")} AS userdisplayname,
       len(fields) > len(header) AS too_many_fields
FROM {_RECORDS} WHERE file_name = 'comments.csv'
"""

COERCED_POSTS = f"""
SELECT record_id, {_number_with_default_sql("Id")}, {_number_with_default_sql("Score")}, {_number_with_default_sql("ViewCount")},
       {_number_with_default_sql("OwnerUserId")},
       {_parse_date_sql(_field_sql("CreationDate", "CreaionDate"))} AS creationdate,
       {_parse_date_sql(_field_sql("LastActivityDate", "LasActivityDate"))} AS lastactivitydate,
       {_parse_date_sql(_field_sql("ClosedDate"))} AS closeddate,
       CASE WHEN {_header_position_sql("Title")} > 0 THEN {clean_text(_field_sql("Title"), 250)} END AS title
FROM {_RECORDS} WHERE file_name = 'posts.csv'
"""

HEADER_CHECK = """
SELECT file_id, file_name, header_line, record_count,
       coalesce(array_to_string(list_sort(list_filter(
           string_split('Id' || further, ','),
           lambda name: NOT list_contains(string_split(header_line, ','), name))), ','), '')
           AS missing_columns,
       missing_columns = '' AS loadable
FROM (SELECT file_id, file_name, header_line, count(*) AS record_count,
             CASE file_name
             WHEN 'users.csv' THEN ',CreationDate,LastAccessDate'
             WHEN 'posts.csv' THEN ',AcceptedAnswerId,AnswerCount,Body,FavoriteCount'
                 || ',LastEditorDisplayName,LastEditorUserId,OwnerDisplayName,OwnerUserId'
                 || ',Tags,Title,ViewCount'
             WHEN 'comments.csv' THEN ',CreationDate,PostId,Text,UserDisplayName'
             WHEN 'badges.csv' THEN ',Date,Name,UserId'
             WHEN 'votes.csv' THEN ',CreationDate,PostId,UserId'
             WHEN 'tags.csv' THEN ',Count,ExcerptPostId,TagName,WikiPostId'
             WHEN 'postLinks.csv' THEN ',PostId,RelatedPostId'
             ELSE '' END AS further
      FROM qa_csv_records GROUP BY 1, 2, 3)
"""

STRICT_DATE_CHECK = f"""
SELECT file_id, file_name, count(*) AS record_count, count(*) FILTER (bad) AS bad_records,
       min(record_id) FILTER (bad) AS first_bad_record, bad_records = 0 AS accepted
FROM (SELECT *, CASE file_name
                WHEN 'users.csv' THEN {_is_malformed_date_sql("CreationDate")} OR {_is_malformed_date_sql("LastAccessDate")}
                WHEN 'badges.csv' THEN {_is_malformed_date_sql("Date")}
                ELSE {_is_malformed_date_sql("CreationDate")} END AS bad
      FROM {_RECORDS} WHERE file_name IN ('users.csv', 'comments.csv', 'votes.csv', 'badges.csv'))
GROUP BY 1, 2
"""

VOTE_OUTCOMES = f"""
SELECT record_id, vote_business_key,
       coalesce(defect, if(record_id = min(record_id) OVER (PARTITION BY vote_business_key, defect),
                           'loaded', 'repeated_id')) AS outcome
FROM (SELECT record_id, {_parse_number_sql(_field_sql("Id"))} AS vote_business_key,
             CASE WHEN len(fields) <> len(header) THEN 'field_count'
                  WHEN vote_business_key IS NULL THEN 'bad_id'
                  WHEN {_is_malformed_number_sql("PostId")} OR {_is_malformed_number_sql("UserId")}
                    OR {_is_malformed_number_sql("VoteTypeId")} OR {_is_malformed_number_sql("BountyAmount")}
                  THEN 'bad_number'
                  WHEN {_is_malformed_date_sql("CreationDate")} THEN 'bad_date' END AS defect
      FROM {_RECORDS} WHERE file_name = 'votes.csv')
"""
