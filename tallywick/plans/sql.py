"""Shared DuckDB SQL expressions and subqueries."""


def sql_tokens(text: str) -> str:
    """Return SQL that tokenizes ``text`` into a list of lowercase words."""
    return f"regexp_extract_all(lower({text}), '[a-z0-9_]+')"


def sql_utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def sql_timestamp_seconds(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timezone-naive UTC timestamp."""
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def sql_hour_bucket(seconds: str) -> str:
    """Return SQL that formats epoch seconds as a ``yyyy/MM/dd/HH`` bucket path."""
    return f"strftime({sql_timestamp_seconds(seconds)}, '%Y/%m/%d/%H')"


def sql_iso(timestamp: str) -> str:
    """Return SQL that formats a timezone-naive UTC timestamp as ISO 8601 with milliseconds."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def sql_iso_seconds(text: str, fraction_pattern: str = "") -> str:
    """Return SQL that parses an ISO 8601 string to whole epoch seconds, or null if it is invalid.

    ``fraction_pattern`` is the regex for the allowed fractional seconds.
    """
    iso_pattern = (
        r"\d{4}-\d\d-\d\dT([01]?\d|2[0-3]):\d\d?:[0-5]\d"
        + fraction_pattern
        + r"(Z|[+-]\d\d:[0-5]\d)"
    )
    local_seconds = rf"epoch_us(try_strptime(regexp_extract({text}, '^.*T\d+:\d+:\d\d'), '%Y-%m-%dT%H:%M:%S')) // 1000000"
    offset_seconds = (
        f"try(({text}[-6] || '60')::INT * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT))"
    )
    return f"CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN {local_seconds} - if({text} LIKE '%Z', 0, {offset_seconds}) END"


FEED_TOKENS = f"""(
    SELECT line_id, received_at, time_s, unnest(words) AS word, (generate_subscripts(words, 1) - 1)::INT AS pos
    FROM (
        SELECT line_id, {sql_utc("received_at")} AS received_at, {sql_iso_seconds("sent_iso")} AS time_s,
            {sql_tokens("line")} AS words
        FROM feed_lines
    )
)"""

FEED_RUNNING_COUNTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS n FROM {FEED_TOKENS}
)"""

FILE_TOKENS = f"""(
    SELECT file_id, modified_at, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM (SELECT file_id, {sql_utc("modified_at")} AS modified_at, {sql_tokens("body")} AS words FROM text_files)
)"""

VALID_EVENTS = "(SELECT * FROM word_events WHERE word IS NOT NULL AND cnt IS NOT NULL)"

TIMESTAMPED_EVENTS = (
    f"(SELECT * FROM {VALID_EVENTS} WHERE time_s BETWEEN 0 AND 9999999999)"
)

FLAGGED_EVENTS = f"""(
    SELECT *, coalesce((time_s // 86400 + 1) * 86400 + 3600 <= seen_s, false) AS late
    FROM (
        SELECT *, max(time_s) OVER (
            ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen_s
        FROM {TIMESTAMPED_EVENTS}
    )
)"""
