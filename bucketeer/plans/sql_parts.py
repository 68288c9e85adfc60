"""DuckDB SQL fragments shared by the reference queries that test the jobs.

They restate the column functions in SQL: the instant inside a version-1 key,
date-text parsing, the last-write-wins reduction of the write log.
"""

# Version-1 key with the RFC 4122 variant.
V1_RE = r"'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$'"

# Store date text.
DATE_TEXT_RE = r"'^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([A-Za-z]+) (\d{4})$'"

MONTHS_SQL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

ZONE_OFFSET_SQL = ("CASE {z} WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 WHEN 'EST' THEN -300 WHEN 'EDT' THEN -240 "
                   "WHEN 'CET' THEN 60 WHEN 'CEST' THEN 120 WHEN 'IST' THEN 330 WHEN 'AEST' THEN 600 "
                   "WHEN 'AEDT' THEN 660 END")


def saved_at_sql(col: str = "interaction_time") -> str:
    """SQL for the instant inside a version-1 key, null for other keys."""
    ticks = (f"((('0x' || substr({col}, 16, 3))::BIGINT << 48) | (('0x' || substr({col}, 10, 4))::BIGINT << 32)"
             f" | ('0x' || substr({col}, 1, 8))::BIGINT)")
    return f"(CASE WHEN regexp_matches({col}, {V1_RE}) THEN make_timestamp(({ticks} // 10) - 12219292800000000) END)"


def parse_text_sql(col: str) -> str:
    """SQL parsing a store date text with a known zone, null otherwise."""
    def g(i: int) -> str:
        return f"regexp_extract({col}, {DATE_TEXT_RE}, {i})"

    month = f"list_position({MONTHS_SQL}, {g(1)})"
    offset = ZONE_OFFSET_SQL.format(z=g(6))
    wall = (f"try(make_timestamp({g(7)}::BIGINT, {month}, {g(2)}::BIGINT, {g(3)}::BIGINT, {g(4)}::BIGINT,"
            f" {g(5)}::DOUBLE))")
    return (f"(CASE WHEN regexp_matches({col}, {DATE_TEXT_RE}) AND {month} IS NOT NULL AND {offset} IS NOT NULL"
            f" THEN {wall} - to_minutes({offset}) END)")


LWW_CTE = """
WITH top AS (
  SELECT minute, interaction_time, max(writetime) AS writetime, count(*) AS writes
  FROM saver_writes GROUP BY minute, interaction_time
), lww AS (
  SELECT s.minute, s.interaction_time, max(s.processtime) AS processtime, max(s.value) AS value,
         max(s.saverid) AS saverid, max(s.host) AS host, t.writetime, t.writes
  FROM saver_writes s JOIN top t
    ON s.minute = t.minute AND s.interaction_time = t.interaction_time AND s.writetime = t.writetime
  GROUP BY s.minute, s.interaction_time, t.writetime, t.writes
)
"""
