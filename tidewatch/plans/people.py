"""Jobs over person CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import people
from tidewatch.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_csv_lines")


def person_rows_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person rows of every non-empty line."""
    return people.parse_people(_lines(spark, folder))


def person_rows_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not fit the person schema, with the first problem."""
    return people.reject_people(_lines(spark, folder))


def name_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per 10-minute window and name."""
    return people.name_counts(people.parse_people(_lines(spark, folder)))


def name_window_counts_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Rows older than twenty per 10-minute window and name."""
    return people.name_counts(people.parse_people(_lines(spark, folder)), min_age_exclusive=20)


def name_window_counts_paired(spark: SparkSession, folder: str) -> DataFrame:
    """Both name counts per window in one table."""
    return people.paired_name_counts(people.parse_people(_lines(spark, folder)))


# --- oracle SQL (DuckDB, tables registered as views under their names) --------------
# Fields are matched together with the comma after them, on the line plus one more comma,
# so a wholly quoted field must end at a comma or at the end of the line.

PEOPLE_SQL = r"""
WITH split AS (
  SELECT line_id, file_name, line_no, line,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
  FROM person_csv_lines WHERE length(line) > 0
), fields AS (
  SELECT *, len(raw) AS n,
         list_transform(raw, lambda f: nullif(CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                              THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS f
  FROM split
), people AS (
  SELECT line_id, file_name, line_no, line, n, f[1] AS name, f[2] AS age_text,
         CASE WHEN regexp_full_match(coalesce(f[2], ''), '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(coalesce(f[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS "timestamp"
  FROM fields
)
"""

PERSON_ROWS_PARSED_SQL = PEOPLE_SQL + 'SELECT line_id, file_name, name, age, "timestamp" FROM people'

PERSON_ROWS_REJECTED_SQL = PEOPLE_SQL + """
SELECT line_id, file_name, line_no, line,
       CASE WHEN n <> 3 THEN 'field_count'
            WHEN age_text IS NOT NULL AND age IS NULL THEN 'bad_age'
            ELSE 'bad_timestamp' END AS reason
FROM people
WHERE n <> 3 OR (age_text IS NOT NULL AND age IS NULL) OR "timestamp" IS NULL"""

_WINDOW_SQL = """{'start': time_bucket(INTERVAL '10 minutes', "timestamp"),
        'end': time_bucket(INTERVAL '10 minutes', "timestamp") + INTERVAL '10 minutes'} AS "window\""""

NAME_WINDOW_COUNTS_SQL = PEOPLE_SQL + f"""
SELECT {_WINDOW_SQL}, name, count(*) AS "count"
FROM people WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

NAME_WINDOW_COUNTS_FILTERED_SQL = PEOPLE_SQL + f"""
SELECT {_WINDOW_SQL}, name, count(*) AS "count"
FROM people WHERE "timestamp" IS NOT NULL AND age > 20 GROUP BY ALL"""

NAME_WINDOW_COUNTS_PAIRED_SQL = PEOPLE_SQL + f"""
SELECT {_WINDOW_SQL}, name, count(*) AS "count", CAST(count_if(coalesce(age > 20, false)) AS BIGINT) AS count_over_20
FROM people WHERE "timestamp" IS NOT NULL GROUP BY ALL"""
