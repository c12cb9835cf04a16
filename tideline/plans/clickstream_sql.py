"""Reference SQL (DuckDB dialect) for the clickstream jobs, over tables named as in the folder.

Each constant states what one job returns, independently of the Spark plan; tests run it
on DuckDB and compare. `VALID_EVENTS_SQL` is the shared typed-event view.
"""

_TEXT = ["deviceType", "uid", "os", "ip", "channel", "event", "net", "device", "version"]


def _text_ok(f: str) -> str:
    return f"(t_{f} IS NULL OR t_{f} IN ('VARCHAR', 'NULL'))"


def _whole_ok(f: str, sql_type: str) -> str:
    return (
        f"(t_{f} IS NULL OR t_{f} = 'NULL' "
        f"OR (t_{f} IN ('UBIGINT', 'BIGINT') AND TRY_CAST(s_{f} AS {sql_type}) IS NOT NULL) "
        f"OR (t_{f} = 'VARCHAR' AND regexp_full_match(s_{f}, '[+-]?[0-9]+') AND TRY_CAST(s_{f} AS {sql_type}) IS NOT NULL))"
    )


VALID_EVENTS_SQL = (
    "SELECT seq, pt, "
    "json_extract_string(j, '$.deviceType') AS deviceType, json_extract_string(j, '$.uid') AS uid, "
    "CASE WHEN t_product = 'OBJECT' THEN struct_pack(name := json_extract_string(j, '$.product.name'), "
    "category := json_extract_string(j, '$.product.category')) END AS product, "
    "json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ip') AS ip, "
    "COALESCE(TRY_CAST(s_nu AS INTEGER), 0) AS nu, json_extract_string(j, '$.channel') AS channel, "
    "COALESCE(TRY_CAST(s_time AS BIGINT), 0) AS time, json_extract_string(j, '$.event') AS event, "
    "json_extract_string(j, '$.net') AS net, json_extract_string(j, '$.device') AS device, "
    "json_extract_string(j, '$.version') AS version "
    "FROM (SELECT seq, pt, j, json_type(j) AS t_top, "
    + ", ".join(f"json_type(j, '$.{f}') AS t_{f}" for f in _TEXT)
    + ", json_type(j, '$.nu') AS t_nu, json_extract_string(j, '$.nu') AS s_nu, "
    "json_type(j, '$.time') AS t_time, json_extract_string(j, '$.time') AS s_time, "
    "json_type(j, '$.product') AS t_product, json_type(j, '$.product.name') AS t_name, "
    "json_type(j, '$.product.category') AS t_category "
    "FROM (SELECT seq, pt, CASE WHEN json_valid(line) AND NOT regexp_matches("
    "regexp_replace(line, '\"([^\"\\\\]|\\\\.)*\"', '', 'g'), ',[ \\t\\n\\r]*[}\\]]') "
    "THEN line END AS j FROM access_log) WHERE j IS NOT NULL) "
    "WHERE t_top = 'OBJECT' AND "
    + " AND ".join(_text_ok(f) for f in _TEXT)
    + " AND " + _whole_ok("nu", "INTEGER") + " AND " + _whole_ok("time", "BIGINT")
    + " AND (t_product IS NULL OR t_product = 'NULL' OR (t_product = 'OBJECT' AND "
    + _text_ok("name") + " AND " + _text_ok("category") + "))"
)

# DuckDB's JSON reader accepts a trailing comma before a closing bracket; such lines are
# not valid events, so they are rejected explicitly above.
_EV = f"WITH ev AS ({VALID_EVENTS_SQL})"
# Blank text: null, or only Java white space (see tideline.functions.text).
_NOT_BLANK_IP = "ip IS NOT NULL AND NOT regexp_full_match(ip, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{205F}\\x{3000}]*')"
_PROV = "(SELECT ip, province FROM ip_info WHERE province IS NOT NULL AND NOT regexp_full_match(province, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{205F}\\x{3000}]*'))"

PARSE_ACCESS_LOG_SQL = VALID_EVENTS_SQL

STARTUPS_BY_OS_SQL = f"{_EV} SELECT os, nu, count(*)::BIGINT AS count FROM ev WHERE event = 'startup' GROUP BY os, nu"

STARTUPS_BY_VERSION_SQL = f"{_EV} SELECT version, nu, count(*)::BIGINT AS count FROM ev WHERE event = 'startup' GROUP BY version, nu"

STARTUPS_BY_PROVINCE_SQL = (
    f"{_EV} SELECT p.province, e.nu, count(*)::BIGINT AS count FROM ev e JOIN {_PROV} p ON e.ip = p.ip "
    f"WHERE e.event = 'startup' AND {_NOT_BLANK_IP.replace('ip ', 'e.ip ').replace('(ip,', '(e.ip,')} GROUP BY p.province, e.nu"
)

STARTUPS_BY_PROVINCE_CHANNEL_SQL = (
    f"{_EV} SELECT p.province, e.channel, e.nu, count(*)::BIGINT AS count FROM ev e JOIN {_PROV} p ON e.ip = p.ip "
    f"WHERE e.event = 'startup' AND {_NOT_BLANK_IP.replace('ip ', 'e.ip ').replace('(ip,', '(e.ip,')} GROUP BY p.province, e.channel, e.nu"
)

STARTUPS_BY_PROVINCE_CHANNEL_LITERAL_SQL = (
    f"{_EV} SELECT p.province, arg_min(e.channel, e.seq) AS channel, e.nu, count(*)::BIGINT AS count "
    f"FROM ev e JOIN {_PROV} p ON e.ip = p.ip "
    f"WHERE e.event = 'startup' AND {_NOT_BLANK_IP.replace('ip ', 'e.ip ').replace('(ip,', '(e.ip,')} GROUP BY p.province, e.nu"
)

NEW_DEVICES_SQL = (
    f"{_EV} SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY os, device ORDER BY seq) AS rn "
    "FROM ev WHERE event = 'startup') WHERE rn = 1"
)

DEVICE_REGISTRY_SINK_SQL = (
    f"{_EV}, nd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY os, device ORDER BY seq) AS rn "
    "FROM ev WHERE event = 'startup') WHERE rn = 1) "
    "SELECT 'access-newuser-device-2026-3-2' AS key, device AS field, COALESCE(arg_max(uid, seq), 'null') AS value "
    "FROM nd WHERE device IS NOT NULL GROUP BY device"
)

_SLIDING = (
    f"{_EV}, pe AS (SELECT seq, time, event, product.category AS category, product.name AS product, "
    "max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m "
    "FROM ev WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL), "
    "w AS (SELECT pe.*, s AS ws FROM pe, "
    "unnest(range(time - (time - 30000 * floor(time / 30000)::BIGINT) - 270000, time - (time - 30000 * floor(time / 30000)::BIGINT) + 1, 30000)) AS r(s)) "
)

SLIDING_PRODUCT_COUNT_SQL = (
    _SLIDING
    + ", c AS (SELECT event, category, product, make_timestamp(ws * 1000) AS window_start, "
    "make_timestamp((ws + 300000) * 1000) AS window_end, count(*)::BIGINT AS count FROM w "
    "WHERE ws + 300000 > time AND (m IS NULL OR ws + 300000 > m - 20000) GROUP BY ALL) SELECT * FROM c"
)

TOP_PRODUCTS_SQL = (
    SLIDING_PRODUCT_COUNT_SQL.replace(" SELECT * FROM c", "")
    + " SELECT event, category, window_start, window_end, rank::INTEGER AS rank, product, count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event, category, window_start ORDER BY count DESC, product ASC NULLS FIRST) AS rank "
    "FROM c) WHERE rank <= 3"
)

LATE_ACCESS_EVENTS_SQL = (
    f"{_EV}, pe AS (SELECT seq, time, event, product.category AS category, product.name AS product, "
    "max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m "
    "FROM ev WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL) "
    "SELECT seq, time, m AS max_seen_time, event, category, product FROM pe "
    "WHERE m IS NOT NULL AND 30000 * floor(time / 30000)::BIGINT + 300000 <= m - 20000"
)

STARTUP_EVENTS_SQL = f"{_EV} SELECT * FROM ev WHERE event = 'startup'"

PRODUCT_EVENTS_SQL = f"{_EV} SELECT * FROM ev WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL"

PROJECT_DIMENSIONS_SQL = f"{_EV} SELECT seq, os, nu, 1::BIGINT AS one FROM ev WHERE event = 'startup'"

ENRICH_PROVINCE_SQL = (
    f"{_EV} SELECT e.seq, e.ip, p.province, e.channel, e.nu FROM ev e JOIN {_PROV} p ON e.ip = p.ip "
    f"WHERE e.event = 'startup' AND {_NOT_BLANK_IP.replace('ip ', 'e.ip ').replace('(ip,', '(e.ip,')}"
)

# A stream job's final result equals its batch job's over the whole table.
TEXT_FILE_STREAM_SQL = "SELECT line FROM access_log"


def _field_sql(cols: list[str]) -> str:
    return " || '_' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols)


def _hash_sql(name: str, counts_sql: str, cols: list[str]) -> str:
    return f"SELECT '{name}' AS hash, {_field_sql(cols)} AS field, CAST(count AS VARCHAR) AS value FROM ({counts_sql})"


# The four dated launch hashes of 2026-03-02, as one table of (hash, field, value).
LAUNCH_COUNTS_ALL_SQL = " UNION ALL ".join(
    [
        _hash_sql("access-user-os-2026-3-2", STARTUPS_BY_OS_SQL, ["os", "nu"]),
        _hash_sql("access-user-version-2026-3-2", STARTUPS_BY_VERSION_SQL, ["version", "nu"]),
        _hash_sql("access-user-province-2026-3-2", STARTUPS_BY_PROVINCE_SQL, ["province", "nu"]),
        _hash_sql("access-user-province-channel-2026-3-2", STARTUPS_BY_PROVINCE_CHANNEL_SQL, ["province", "channel", "nu"]),
    ]
)

HASH_SINK_COMPOSITE_SQL = (
    f"SELECT 'access-user-province-channel-2026-3-2' AS key, {_field_sql(['province', 'channel', 'nu'])} AS field, "
    f"CAST(count AS VARCHAR) AS value, province, channel, nu FROM ({STARTUPS_BY_PROVINCE_CHANNEL_SQL})"
)

# Replies of the lookup table for the distinct non-blank client addresses of valid events.
ENRICH_REMOTE_LOOKUP_SQL = (
    f"{_EV} SELECT i.* FROM ip_info i WHERE i.ip IN (SELECT ip FROM ev WHERE {_NOT_BLANK_IP})"
)

# Every client address with its reply, if there is one.
ADDRESS_BOOK_SQL = (
    f"{_EV}, a AS (SELECT ip, min(pt) AS first_seen FROM ev WHERE {_NOT_BLANK_IP} GROUP BY ip) "
    "SELECT a.ip, a.first_seen, i.ip IS NOT NULL AS answered, i.status, i.info, i.infocode, i.country, i.province, i.city, i.district, i.isp, i.location "
    "FROM a LEFT JOIN ip_info i ON a.ip = i.ip"
)
