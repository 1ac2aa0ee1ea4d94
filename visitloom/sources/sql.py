"""Reading the delivered CSV lines in plain DuckDB SQL, which the tests compare the queries with."""

from visitloom.operators.sql import SIGNUP_DAY


def split_lines_sql(table: str, needed: str) -> str:
    """Every line with its ``fields``, its file's header ``names``, and the needed names that are ``missing``."""
    return f"""
SELECT *, list_sort(list_filter({needed}, lambda name: NOT list_contains(names, name))) AS missing
FROM (
    SELECT *, coalesce(max(CASE WHEN line_no = 1 THEN fields END) OVER (PARTITION BY file_name), []) AS names
    FROM (
        SELECT file_name, line_no,
            CASE WHEN trim(line_text, ' ') <> '' THEN list_transform(
                regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1), lambda field: trim(field, '"'))
            ELSE [] END AS fields
        FROM {table}
    )
)"""


def _field_sql(header: str) -> str:
    return f"nullif(fields[list_position(names, '{header}')], '')"


VISIT_LINES = split_lines_sql(
    "visit_csv_lines",
    "['webClientID', 'VisitDateTime', 'ProductID', 'UserID', 'Activity', 'OS']",
)
USER_LINES = split_lines_sql("user_csv_lines", "['UserID', 'Signup Date']")
_IS_ACCEPTED_DATA = "line_no <> 1 AND len(fields) > 0 AND len(missing) = 0"

READ_VISIT_FILES = f"""
SELECT file_name, {_field_sql("webClientID")} AS web_client_id, {_field_sql("VisitDateTime")} AS visit_datetime,
    {_field_sql("ProductID")} AS product_id, {_field_sql("UserID")} AS user_id, {_field_sql("Activity")} AS activity,
    {_field_sql("OS")} AS os, {_field_sql("Browser")} AS browser, {_field_sql("City")} AS city, {_field_sql("Country")} AS country
FROM ({VISIT_LINES}) WHERE {_IS_ACCEPTED_DATA}"""

READ_USER_FILES = f"""
SELECT *, {SIGNUP_DAY} AS signup_day FROM (
    SELECT file_name, {_field_sql("UserID")} AS user_id, {_field_sql("Signup Date")} AS signup_date,
        {_field_sql("Segment")} AS segment
    FROM ({USER_LINES}) WHERE {_IS_ACCEPTED_DATA}
)"""
