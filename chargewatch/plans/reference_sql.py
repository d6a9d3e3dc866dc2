"""Reference SQL for the batch reports, written for DuckDB.

Each constant states what one report returns, independently of the Spark
code, over views named ``recharge_log``, ``province_codes`` and
``failtop_board``.  The tests run both and compare the results.  Rounding
uses integer arithmetic, as the Spark code does, because printf-style
formatting differs between engines for values such as 1/32.
"""

from __future__ import annotations

_FIELDS = (
    "bussinessRst", "channelCode", "chargefee", "clientIp", "gateway_id", "interFacRst", "logOutTime",
    "orderId", "payPhoneNo", "phoneno", "provinceCode", "rateoperateid", "receiveNotifyTime", "requestId",
    "retMsg", "serverIp", "serverPort", "serviceName", "shouldfee", "srcChannel", "sysId",
)
_NUMERIC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIMMED_FEE = r"regexp_replace(chargefee, '^\s+|\s+$', '', 'g')"
_IS_REQUEST = "coalesce(lower(serviceName) = 'sendrechargereq', false)"


def _decoded(min_len: int) -> str:
    fields = ",\n    ".join(
        f"CASE WHEN is_object THEN json_extract_string(line, '$.{name}') END AS {name}" for name in _FIELDS
    )
    return f"""
lines AS (
  SELECT source_file, line_no, received_at, line,
    regexp_matches(line, '^\\s*$') AS blank,
    coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS is_object
  FROM recharge_log
),
fields AS (
  SELECT *,
    {fields}
  FROM lines
),
decoded AS (
  SELECT *,
    CASE
      WHEN NOT blank AND NOT is_object THEN 'malformed_json'
      WHEN serviceName IS NULL THEN 'missing_service'
      WHEN {_IS_REQUEST} AND bussinessRst IS NULL THEN 'missing_result'
      WHEN {_IS_REQUEST} AND bussinessRst = '0000'
        AND NOT coalesce(regexp_full_match({_TRIMMED_FEE}, '{_NUMERIC}'), false) THEN 'invalid_fee'
      WHEN {_IS_REQUEST} AND (requestId IS NULL OR length(requestId) < {min_len}) THEN 'invalid_request_id'
    END AS reject_reason
  FROM fields
)"""


_DIM = """
dim AS (
  SELECT toks[1] AS province_code, arg_max(toks[2], line_no) AS province
  FROM (SELECT line_no, regexp_extract_all(line, '\\S+') AS toks FROM province_codes)
  WHERE len(toks) > 0
  GROUP BY 1
)"""


def _requests(min_len: int) -> str:
    return _decoded(min_len) + f""",
requests AS (
  SELECT requestId AS request_id, provinceCode AS province_code, bussinessRst AS result_code,
    CASE WHEN length(requestId) >= 8 THEN left(requestId, 8) END AS day,
    CASE WHEN length(requestId) >= 10 THEN left(requestId, 10) END AS hour,
    CASE WHEN length(requestId) >= 12 THEN left(requestId, 12) END AS minute,
    coalesce(bussinessRst = '0000', false) AS is_success,
    CASE WHEN bussinessRst = '0000' THEN TRY_CAST({_TRIMMED_FEE} AS DECIMAL(24,6))
         ELSE CAST(0 AS DECIMAL(24,6)) END AS amount
  FROM decoded
  WHERE reject_reason IS NULL AND {_IS_REQUEST}
),
""" + _DIM + """,
named AS (
  SELECT r.*, coalesce(d.province, '未知') AS province
  FROM requests r LEFT JOIN dim d ON r.province_code = d.province_code
)"""


def _rate(f: str, n: str) -> str:
    bp = f"(({f}) * 20000 + ({n})) // (2 * ({n}))"
    return f"(({bp}) // 10000)::VARCHAR || '.' || lpad((({bp}) % 10000)::VARCHAR, 4, '0')"


def _percent(f: str, n: str) -> str:
    bp = f"(({f}) * 20000 + ({n})) // (2 * ({n}))"
    return f"(({bp}) // 100)::VARCHAR || '.' || lpad((({bp}) % 100)::VARCHAR, 2, '0') || '%'"


def _utc_day(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def _compact_ms(text: str) -> str:
    """Epoch milliseconds of a 17-digit UTC compact time, null unless it is a real instant."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{17}}') THEN "
        f"epoch_ms(try_strptime(left({text}, 14), '%Y%m%d%H%M%S')) + CAST(substr({text}, 15, 3) AS BIGINT) END"
    )


_DAILY_STATS = f"""
daily AS (
  SELECT day, province, count(*)::BIGINT AS requests, count_if(is_success)::BIGINT AS successes,
    (count(*) - count_if(is_success))::BIGINT AS fail_count
  FROM named GROUP BY day, province
),
daily_stats AS (
  SELECT day, province, requests, successes, fail_count,
    {_rate('fail_count', 'requests')} AS fail_rate,
    {_percent('fail_count', 'requests')} AS fail_percent
  FROM daily
)"""

_DAILY_TOP3 = _DAILY_STATS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY fail_count DESC, province) AS rank
  FROM daily_stats
),
daily_top AS (SELECT * FROM ranked WHERE rank <= 3)"""

_TOP3 = _DAILY_STATS + """,
top3 AS (SELECT * FROM daily_stats ORDER BY fail_count DESC, day, province LIMIT 3)"""

_LATENCY = """,
latency AS (
  SELECT requestId AS request_id, left(requestId, 8) AS day,
    coalesce(d.province, '未知') AS province,
    (""" + _compact_ms("receiveNotifyTime") + ") - (" + _compact_ms("left(requestId, 17)") + """) AS latency_ms
  FROM decoded LEFT JOIN dim d ON decoded.provinceCode = d.province_code
  WHERE is_object
)"""


RECHARGE_LOG_DECODE_SQL = "WITH " + _decoded(8) + """
SELECT source_file, line_no, serviceName, bussinessRst, chargefee, provinceCode, requestId, receiveNotifyTime,
  logOutTime, orderId, phoneno, payPhoneNo, retMsg, reject_reason
FROM decoded"""

RECHARGE_LOG_REJECTS_SQL = "WITH " + _decoded(8) + """
SELECT source_file, line_no, received_at, line, reject_reason FROM decoded WHERE reject_reason IS NOT NULL"""

RECHARGE_LOG_LANDING_SQL = "WITH " + _decoded(8) + """
SELECT source_file, line_no, received_at, """ + ", ".join(_FIELDS) + """, left(requestId, 8) AS day
FROM decoded WHERE reject_reason IS NULL"""

PROVINCE_DIMENSION_SQL = "WITH " + _DIM + """
SELECT province_code, province FROM dim"""

RECHARGE_REQUESTS_SQL = "WITH " + _requests(8) + """
SELECT request_id, province_code, day, minute, is_success, amount, amount <> 0 AS is_paid FROM requests"""

PROVINCE_LOOKUP_SQL = "WITH " + _requests(8) + """
SELECT request_id, province_code, province FROM named"""

DAILY_FAILURE_STATS_SQL = "WITH " + _requests(8) + "," + _DAILY_STATS + """
SELECT day, province, requests, successes, fail_count, fail_rate, fail_percent FROM daily_stats"""

TOP_FAILING_PROVINCES_SQL = "WITH " + _requests(8) + "," + _TOP3 + """
SELECT day, province, fail_count, fail_rate FROM top3"""

DAILY_TOP_FAILURES_SQL = "WITH " + _requests(8) + "," + _DAILY_TOP3 + """
SELECT day, province, fail_count, fail_rate, CAST(rank AS INTEGER) AS rank FROM daily_top"""

TOP_FAILURES_FOR_DAY_SQL = "WITH " + _requests(8) + "," + _DAILY_TOP3 + """
SELECT day, province, fail_count, fail_rate, CAST(rank AS INTEGER) AS rank FROM daily_top WHERE day = '20240315'"""

FAILURE_REPORT_LINES_SQL = "WITH " + _requests(8) + "," + _TOP3 + """
SELECT '(' || day || ',' || province || ',' || fail_count::VARCHAR || ',' || fail_rate || ')' AS line FROM top3"""

FAILURE_BOARD_UPSERT_SQL = "WITH " + _requests(8) + "," + _TOP3 + """,
updates AS (SELECT day AS time, province, CAST(fail_count AS INTEGER) AS failNumber, fail_percent AS failRate FROM top3)
SELECT DISTINCT b.time, b.province, b.failNumber, b.failRate FROM failtop_board b
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.time = b.time AND u.province = b.province)
UNION ALL SELECT time, province, failNumber, failRate FROM updates"""

DAILY_FAILURE_BOARD_UPSERT_SQL = "WITH " + _requests(8) + "," + _DAILY_TOP3 + """,
updates AS (
  SELECT day AS time, province, CAST(fail_count AS INTEGER) AS failNumber, fail_percent AS failRate FROM daily_top
)
SELECT DISTINCT b.time, b.province, b.failNumber, b.failRate FROM failtop_board b
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.time = b.time AND u.province = b.province)
UNION ALL SELECT time, province, failNumber, failRate FROM updates"""

FAILURE_BOARD_STALE_ROWS_SQL = "WITH " + _requests(8) + "," + _DAILY_TOP3 + """
SELECT b.time, b.province, b.failNumber, b.failRate FROM failtop_board b
WHERE b.time IN (SELECT day FROM daily_top)
  AND NOT EXISTS (SELECT 1 FROM daily_top t WHERE t.day = b.time AND t.province = b.province)"""

HOURLY_FAILURE_STATS_SQL = "WITH " + _requests(10) + """,
hourly AS (
  SELECT hour, province, count(*)::BIGINT AS requests, count_if(NOT is_success)::BIGINT AS fail_count
  FROM named GROUP BY hour, province
)
SELECT hour, province, requests, fail_count, """ + _rate("fail_count", "requests") + """ AS fail_rate FROM hourly"""

PROVINCE_FAILURE_TOTALS_SQL = "WITH " + _requests(8) + """,
totals AS (
  SELECT province, count(*)::BIGINT AS requests, count_if(NOT is_success)::BIGINT AS fail_count,
    count(DISTINCT day)::BIGINT AS days
  FROM named GROUP BY province
)
SELECT province, requests, fail_count, """ + _rate("fail_count", "requests") + """ AS fail_rate, days FROM totals"""

FAILURE_RESULT_CODES_SQL = "WITH " + _requests(8) + """
SELECT day, result_code, count(*)::BIGINT AS fail_count FROM requests WHERE NOT is_success GROUP BY day, result_code"""

UNKNOWN_PROVINCE_CODES_SQL = "WITH " + _requests(8) + """
SELECT province_code, count(*)::BIGINT AS requests, count_if(NOT is_success)::BIGINT AS fail_count,
  min(day) AS first_day, max(day) AS last_day
FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.province_code = r.province_code)
GROUP BY province_code"""


def _volume_sql(bucket: str, min_len: int, as_text: bool) -> str:
    amount = "CAST(round(amount_sum, 2) AS DECIMAL(38,2))"
    if as_text:
        amount = f"CAST({amount} AS VARCHAR)"
    return "WITH " + _requests(min_len) + f""",
volume AS (
  SELECT {bucket}, province, count_if(amount <> 0)::BIGINT AS recharge_count, sum(amount) AS amount_sum
  FROM named GROUP BY {bucket}, province
)
SELECT {bucket}, province, recharge_count, {amount} AS recharge_amount FROM volume"""


MINUTE_RECHARGE_VOLUME_SQL = _volume_sql("minute", 12, as_text=True)
HOURLY_RECHARGE_VOLUME_SQL = _volume_sql("hour", 10, as_text=False)
DAILY_RECHARGE_VOLUME_SQL = _volume_sql("day", 8, as_text=False)

MINUTE_REPORT_LINES_SQL = (
    "WITH report AS (" + MINUTE_RECHARGE_VOLUME_SQL + """)
SELECT '(' || minute || ',' || province || ',' || recharge_count::VARCHAR || ',' || recharge_amount || ')' AS line
FROM report"""
)

DAILY_PROVINCE_SUMMARY_SQL = "WITH " + _requests(8) + """,
summary AS (
  SELECT day, province, count(*)::BIGINT AS requests, count_if(is_success)::BIGINT AS successes,
    (count(*) - count_if(is_success))::BIGINT AS fail_count,
    count_if(amount <> 0)::BIGINT AS recharge_count, sum(amount) AS amount_sum
  FROM named GROUP BY day, province
)
SELECT day, province, requests, successes, fail_count, """ + _rate("fail_count", "requests") + """ AS fail_rate,
  recharge_count, CAST(round(amount_sum, 2) AS DECIMAL(38,2)) AS recharge_amount
FROM summary"""

PEAK_MINUTES_SQL = "WITH " + _requests(12) + """,
volume AS (
  SELECT minute, province, count_if(amount <> 0)::BIGINT AS recharge_count, sum(amount) AS amount_sum
  FROM named GROUP BY minute, province
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY amount_sum DESC, recharge_count DESC, minute, province) AS rank FROM volume
)
SELECT minute, province, recharge_count, CAST(round(amount_sum, 2) AS DECIMAL(38,2)) AS recharge_amount,
  CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10"""

MINUTE_TOP_PROVINCE_SQL = "WITH " + _requests(12) + """,
volume AS (
  SELECT minute, province, count_if(amount <> 0)::BIGINT AS recharge_count, sum(amount) AS amount_sum
  FROM named GROUP BY minute, province
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY minute ORDER BY recharge_count DESC, amount_sum DESC, province) AS rn
  FROM volume WHERE recharge_count >= 1
)
SELECT minute, province, recharge_count, CAST(round(amount_sum, 2) AS DECIMAL(38,2)) AS recharge_amount
FROM ranked WHERE rn = 1"""

REQUEST_LATENCY_SQL = "WITH " + _requests(8) + _LATENCY + """
SELECT request_id, day, province, latency_ms FROM latency"""

LATENCY_BY_DAY_PROVINCE_SQL = "WITH " + _requests(8) + _LATENCY + """
SELECT day, province, count(*)::BIGINT AS latency_count, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
  avg(latency_ms)::DOUBLE AS avg_ms
FROM latency WHERE latency_ms IS NOT NULL AND day IS NOT NULL GROUP BY day, province"""

LATENCY_QUANTILES_SQL = "WITH " + _requests(8) + _LATENCY + """,
ordered AS (
  SELECT province, latency_ms,
    row_number() OVER (PARTITION BY province ORDER BY latency_ms) AS pos,
    count(*) OVER (PARTITION BY province) AS n
  FROM latency WHERE latency_ms IS NOT NULL
)
SELECT province, max(n)::BIGINT AS latency_count,
  max(CASE WHEN pos = CAST(ceil(0.50 * n) AS BIGINT) THEN latency_ms END) AS p50_ms,
  max(CASE WHEN pos = CAST(ceil(0.95 * n) AS BIGINT) THEN latency_ms END) AS p95_ms,
  max(CASE WHEN pos = CAST(ceil(0.99 * n) AS BIGINT) THEN latency_ms END) AS p99_ms
FROM ordered GROUP BY province"""

REJECT_REASON_COUNTS_SQL = "WITH " + _decoded(8) + """
SELECT """ + _utc_day("received_at") + """ AS received_day, reject_reason, count(*)::BIGINT AS rows
FROM decoded WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""

DAILY_SERVICE_COUNTS_SQL = "WITH " + _decoded(8) + """
SELECT """ + _utc_day("received_at") + """ AS received_day, serviceName AS service_name, count(*)::BIGINT AS lines
FROM decoded WHERE is_object AND serviceName IS NOT NULL GROUP BY 1, 2"""

PHONE_RECHARGE_FREQUENCY_SQL = "WITH " + _decoded(8) + """
SELECT left(requestId, 8) AS day, phoneno, count(*)::BIGINT AS recharge_count
FROM decoded WHERE reject_reason IS NULL AND """ + _IS_REQUEST + """ AND bussinessRst = '0000'
  AND regexp_matches(trim(chargefee), '^[+-]?[0.]*[1-9]')
GROUP BY 1, 2"""

REPEATED_REQUEST_IDS_SQL = "WITH " + _decoded(8) + """
SELECT requestId AS request_id, count(*)::BIGINT AS rows, count(DISTINCT line)::BIGINT AS distinct_lines,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM decoded WHERE is_object AND """ + _IS_REQUEST + """ AND requestId IS NOT NULL
GROUP BY requestId HAVING count(*) >= 2"""

ARRIVAL_LAG_BY_DAY_SQL = "WITH " + _decoded(8) + """,
lags AS (
  SELECT left(requestId, 8) AS day,
    epoch_ms(received_at) - (""" + _compact_ms("left(requestId, 17)") + """) AS lag_ms
  FROM decoded WHERE is_object
)
SELECT day, count(*)::BIGINT AS lines, max(lag_ms) AS max_lag_ms,
  count_if(lag_ms > 60000)::BIGINT AS late_minute, count_if(lag_ms > 3600000)::BIGINT AS late_hour,
  count_if(lag_ms > 86400000)::BIGINT AS late_day
FROM lags WHERE lag_ms IS NOT NULL GROUP BY day"""

_LATEST = _decoded(8) + """,
latest AS (
  SELECT requestId AS request_id, source_file, line_no, received_at, bussinessRst, chargefee, provinceCode, phoneno,
    count(*) OVER (PARTITION BY requestId)::BIGINT AS lines
  FROM decoded WHERE reject_reason IS NULL AND """ + _IS_REQUEST + """
  QUALIFY row_number() OVER (PARTITION BY requestId ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
),
attempts AS (
  SELECT *, coalesce(bussinessRst = '0000', false) AS succeeded, """ + _compact_ms("left(request_id, 17)") + """ AS ms
  FROM latest WHERE phoneno <> '' AND """ + _compact_ms("left(request_id, 17)") + """ IS NOT NULL
)"""

LATEST_RECHARGE_REQUESTS_SQL = "WITH " + _LATEST + " SELECT * FROM latest"

SUSPECTED_DOUBLE_CHARGES_SQL = "WITH " + _LATEST + """,
pairs AS (
  SELECT request_id, lag(request_id) OVER w AS previous_request_id, phoneno, ms - lag(ms) OVER w AS gap_ms
  FROM (SELECT *, CAST(trim(chargefee) AS DECIMAL(38,12)) AS fee FROM attempts
        WHERE succeeded AND regexp_matches(trim(chargefee), '^[+-]?[0.]*[1-9]'))
  WINDOW w AS (PARTITION BY phoneno, fee ORDER BY ms, request_id)
)
SELECT * FROM pairs WHERE gap_ms <= 60000"""

RECHARGE_ATTEMPT_SESSIONS_SQL = "WITH " + _LATEST + """,
marked AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY phoneno ORDER BY ms) > 600000, true)::INT AS begins FROM attempts
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY phoneno ORDER BY ms) AS session FROM marked),
timed AS (SELECT *, max(ms) OVER (PARTITION BY phoneno, session) AS last_ms FROM numbered)
SELECT phoneno, make_timestamp(min(ms) * 1000), make_timestamp(max(ms) * 1000), count(*)::BIGINT,
  count_if(NOT succeeded)::BIGINT, NOT bool_or(succeeded AND ms = last_ms)
FROM timed GROUP BY phoneno, session"""

FAILED_REQUEST_RECOVERY_SQL = "WITH " + _decoded(8) + "," + _DIM + """,
started AS (
  SELECT left(requestId, 8) AS day, coalesce(d.province, '未知') AS province, phoneno,
    coalesce(bussinessRst = '0000', false) AS succeeded, """ + _compact_ms("left(requestId, 17)") + """ AS ms
  FROM decoded LEFT JOIN dim d ON decoded.provinceCode = d.province_code
  WHERE reject_reason IS NULL AND """ + _IS_REQUEST + """
)
SELECT day, province, count(*)::BIGINT AS fail_count, count_if(phoneno <> '' AND EXISTS (
    SELECT 1 FROM started s WHERE s.succeeded AND s.phoneno = f.phoneno AND s.ms > f.ms AND s.ms <= f.ms + 3600000
  ))::BIGINT AS recovered_count
FROM started f WHERE NOT succeeded GROUP BY day, province"""

FAILURE_SPIKES_SQL = "WITH hours AS (" + HOURLY_FAILURE_STATS_SQL + """),
rated AS (
  SELECT *, sum(fail_count) OVER p / sum(requests) OVER p AS rate FROM hours WINDOW p AS (PARTITION BY province)
)
SELECT hour, province, requests, fail_count, requests * rate AS expected_fails,
  (fail_count - requests * rate) / sqrt(requests * rate * (1 - rate)) AS score
FROM rated WHERE rate > 0 AND rate < 1 AND (fail_count - requests * rate) / sqrt(requests * rate * (1 - rate)) >= 3"""

_PAID = _decoded(8) + """,
paid AS (
  SELECT left(requestId, 8) AS day, phoneno, payPhoneNo
  FROM decoded WHERE reject_reason IS NULL AND """ + _IS_REQUEST + """ AND bussinessRst = '0000'
    AND regexp_matches(trim(chargefee), '^[+-]?[0.]*[1-9]')
),
dated AS (
  SELECT DISTINCT phoneno, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS date
  FROM paid WHERE phoneno <> '' AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
)"""

WEEKLY_RECHARGE_RETENTION_SQL = "WITH " + _PAID + """,
weeks AS (SELECT DISTINCT phoneno, CAST(date_trunc('week', date) AS DATE) AS week FROM dated),
cohorts AS (SELECT week, min(week) OVER (PARTITION BY phoneno) AS cohort FROM weeks),
counts AS (SELECT cohort, week, count(*)::BIGINT AS phones FROM cohorts GROUP BY ALL)
SELECT strftime(cohort, '%Y%m%d') AS cohort_week, ((week - cohort) // 7)::INT AS weeks_later, phones,
  phones / first(phones) OVER (PARTITION BY cohort ORDER BY week) AS share
FROM counts"""

# Exact counts; the report estimates them.
ACTIVE_PHONES_SQL = "WITH " + _PAID + """,
ranges AS (SELECT DISTINCT date AS last, unnest([1, 7, 30]) AS days FROM dated)
SELECT strftime(last, '%Y%m%d') AS day, days, count(DISTINCT phoneno)::BIGINT AS phones
FROM ranges JOIN dated ON date > last - days AND date <= last GROUP BY last, days"""

PAYER_GROUPS_SQL = "WITH RECURSIVE " + _PAID + """,
pairs AS (SELECT phoneno AS a, payPhoneNo AS b FROM paid WHERE phoneno <> '' AND payPhoneNo <> '' AND phoneno <> payPhoneNo),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reached AS (SELECT a AS phone, a AS other FROM links UNION SELECT r.phone, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT phone, min(other) AS group_id, count(*)::BIGINT AS group_size FROM reached GROUP BY phone"""
