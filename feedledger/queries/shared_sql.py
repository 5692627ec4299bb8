"""DuckDB SQL fragments shared across queries."""

NOW = "TIMESTAMP '2024-01-31'"
KEY = "report_name, status, feed_section, market_run_id, pubversion"
VALUES = "publication_date, opr_dt, opr_hr, opr_interval"
RUN_COLUMNS = (
    "status, attempt_count, started_at, completed_at, last_error, rescrape_target_time"
)

IS_VALID = """(
    report_name || status || feed_section || market_run_id || pubversion || publication_id
    IS NOT NULL)"""
IS_ACTIVE = "status IN ('pending', 'running')"
IS_READY = f"""(status = 'pending' AND attempt_count < max_attempts
    AND coalesce(rescrape_target_time < {NOW}, true))"""
IS_STUCK = (
    f"coalesce(status = 'running' AND started_at < {NOW} - INTERVAL 10 MINUTE, false)"
)
RETRY_BUDGET = "CASE priority WHEN 1 THEN 10 WHEN 2 THEN 5 ELSE 3 END"
STATUS_AFTER_FAILURE = "if(attempt_count >= max_attempts, 'failed', 'pending')"
BACKOFF = "to_minutes(floor(5 * 2 ** (attempt_count - 1))::BIGINT)"
RUNTIME = "((epoch_us(completed_at) - epoch_us(started_at)) / 1e6)"
KNOWN_RUNTIME = f"if(status = 'done' AND completed_at >= started_at, {RUNTIME}, NULL)"

VALID_ROWS = f"(FROM feed_rows WHERE {IS_VALID})"
FIRST_DELIVERIES = f"""(
    SELECT DISTINCT ON (publication_id) * FROM {VALID_ROWS} ORDER BY posted_at, seq)"""
NEW_DELIVERIES = (
    f"(FROM {FIRST_DELIVERIES} ANTI JOIN publications USING (publication_id))"
)
STORED_FACTS = (
    f"(SELECT p.*, {KEY} FROM publications p JOIN report_xref USING (xref_id))"
)
ACTIVE_TASKS = f"(FROM task_ledger WHERE {IS_ACTIVE})"
EVENTS = "(SELECT DISTINCT * FROM task_events)"

OUTCOMES = r"""(
    SELECT DISTINCT outcome_id, queue_id, finished_at,
        CASE WHEN timed_out THEN 'timeout' WHEN exception_text IS NOT NULL THEN 'exception'
            WHEN exit_code = 0 THEN 'success' ELSE 'exit' END AS outcome,
        CASE outcome WHEN 'timeout' THEN 'Timed out after 300s' WHEN 'exception' THEN exception_text
            WHEN 'exit' THEN 'exit=' || coalesce(exit_code::TEXT, 'None') || ' | stderr=' || left(
                regexp_replace(
                    coalesce(stderr, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 500)
        END AS error
    FROM run_outcomes)"""


def recovery_note(recovered_at: str) -> str:
    """Build SQL for the audit message of a stuck task recovered at `recovered_at`."""
    return f"""'Recovered by stuck-job sweep at ' || strftime({recovered_at}, '%Y-%m-%d %H:%M:%S')
        || ' after 10 min threshold (was running since '
        || strftime(started_at, '%Y-%m-%d %H:%M:%S')
        || ', attempt ' || attempt_count || '/' || max_attempts || '). Prior error: '
        || coalesce(last_error, 'none')"""


RECOVERED_LEDGER = f"""(
    SELECT * REPLACE (
        if(recovered, {STATUS_AFTER_FAILURE}, status) AS status,
        if(recovered, NULL, started_at) AS started_at,
        if(recovered, {recovery_note(NOW)}, last_error) AS last_error)
    FROM (SELECT *, {IS_STUCK} AS recovered FROM task_ledger))"""


def with_commands(facts_sql: str) -> str:
    """Build SQL adding each fact's command and task eligibility. Requires the natural key."""
    return f"""(
        SELECT *, coalesce(sys_string || posted_at IS NOT NULL AND priority BETWEEN 1 AND 3, false)
            AS yields
        FROM (
            SELECT f.*, x.xref_id IS NULL AS new_member, x.sys_string AS template,
                x.sys_string || ' -m ' || market_run_id || ' -d ' || strftime(opr_dt, '%Y-%m-%d')
                    || ' -r ' || opr_hr || ' -i ' || opr_interval || ' -v ' || pubversion
                        AS sys_string,
                posted_at AS source_posted_at, coalesce(x.priority, 3) AS priority
            FROM {facts_sql} f LEFT JOIN report_xref x USING ({KEY})))"""


def enqueued_tasks_sql(facts_sql: str) -> str:
    """Build SQL selecting the tasks added to the ledger when the given facts are loaded."""
    return f"""(
        SELECT DISTINCT ON (sys_string, source_posted_at) *
        FROM {with_commands(facts_sql)} ANTI JOIN {ACTIVE_TASKS} USING (sys_string, source_posted_at)
        WHERE yields ORDER BY publication_id)"""


def hours_behind_utc(local_ts: str) -> str:
    """Build SQL for the number of hours Pacific time is behind UTC at `local_ts`.

    DST runs from 03:00 on the second Sunday in March to 01:00 on the first Sunday in November.
    """

    def sunday_on_or_after(month: int, day: int) -> str:
        start_date = f"make_date(year({local_ts}), {month}, {day})"
        return f"{start_date} + ((7 - dayofweek({start_date})) % 7)::INT"

    return f"""if({local_ts} >= {sunday_on_or_after(3, 8)} + INTERVAL 3 HOUR
        AND {local_ts} < {sunday_on_or_after(11, 1)} + INTERVAL 1 HOUR, 7, 8)"""


def window_bound(local_ts: str) -> str:
    """Build SQL formatting a feed-local timestamp as a request window bound with its UTC offset."""
    return f"strftime({local_ts}, '%Y%m%dT%H:%M') || '-0' || {hours_behind_utc(local_ts)} || '00'"


def percentile_sql(expr: str, percentile: int) -> str:
    """Build a nearest-rank percentile: the value at ascending rank ceil(percentile / 100 * n)."""
    rank = f"(count({expr}) * {percentile} + 99) // 100"
    return f"list_sort(list({expr}), 'ASC', 'NULLS LAST')[{rank}]"


PUBLISHED_UTC = f"(publication_date + to_hours({hours_behind_utc('publication_date')}))"


def _extract_column_sql(name: str) -> str:
    def lookup_cell(header_name: str) -> str:
        return f"cells[list_max([i FOR h, i IN header IF lower(h) = '{header_name}'])]"

    if "_" not in name:
        return f"{lookup_cell(name)} AS {name}"
    return f"coalesce(nullif({lookup_cell(name)}, ''), {lookup_cell(name.replace('_', ''))}) AS {name}"


def _parse_integer_sql(name: str, sql_type: str) -> str:
    return rf"try_cast(regexp_extract({name}, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS {sql_type})"


def _parse_timestamp_sql(name: str, pattern: str, formats: list[str]) -> str:
    parsed = f"try_strptime({name}, {formats})"
    return f"if(regexp_full_match({name}, '{pattern}') AND year({parsed}) > 0, {parsed}, NULL)"


_OPERATING_DAY = _parse_timestamp_sql(
    "opr_dt", r"\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}", ["%Y-%m-%d", "%m/%d/%Y"]
)
CAST_EXPRESSIONS = {
    "publication_id": _parse_integer_sql("publication_id", "BIGINT"),
    "publication_date": _parse_timestamp_sql(
        "publication_date",
        r"\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?|\d\d?/\d\d?/\d{4} \d\d?:\d\d?",
        ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"],
    ),
    "opr_dt": f"{_OPERATING_DAY}::DATE",
    "opr_hr": _parse_integer_sql("opr_hr", "INT"),
    "opr_interval": _parse_integer_sql("opr_interval", "INT"),
}
TEXT_RECORDS = f"""(
    SELECT *, {", ".join(map(_extract_column_sql, [*KEY.split(", "), *CAST_EXPRESSIONS]))} FROM feed_records)"""
TYPED_RECORDS = f"""(
    SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in CAST_EXPRESSIONS.items())})
    FROM {TEXT_RECORDS})"""
