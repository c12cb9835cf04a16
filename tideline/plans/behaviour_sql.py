"""Reference SQL (DuckDB dialect) for the reports on users and devices."""

from tideline.plans.clickstream_sql import VALID_EVENTS_SQL

_EV = f"WITH ev AS ({VALID_EVENTS_SQL})"
# White space as the launch counts by province define it.
BLANK = "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{205F}\\x{3000}]*'"

DEVICE_VISITS_SQL = (
    f"{_EV}, g AS (SELECT *, CASE WHEN time - lag(time) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens FROM ev "
    "WHERE device IS NOT NULL AND time > 0 WINDOW w AS (PARTITION BY device ORDER BY time)), "
    "v AS (SELECT *, sum(opens) OVER (PARTITION BY device ORDER BY time RANGE UNBOUNDED PRECEDING) AS visit FROM g) "
    "SELECT device, min(time) AS start_time, max(time) AS end_time, count(*) AS events, "
    "count(*) FILTER (WHERE event = 'startup') AS launches, count(*) FILTER (WHERE event = 'pay') AS payments FROM v GROUP BY device, visit"
)

DEVICE_RETENTION_SQL = (
    f"{_EV}, d AS (SELECT device, channel, seq, time, CAST(make_timestamp(time * 1000) AS DATE) AS day FROM ev "
    "WHERE device IS NOT NULL AND time > 0 AND time < 253402300800000), "
    "f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY device ORDER BY time, seq) = 1) "
    "SELECT f.channel, f.day AS cohort_day, d.day, count(DISTINCT d.device) AS devices FROM d JOIN f ON d.device = f.device GROUP BY ALL"
)

PURCHASE_FUNNEL_SQL = (
    f"{_EV}, s AS (SELECT uid, product.category AS category, product.name AS product, event, time FROM ev "
    "WHERE event IN ('browse', 'cart', 'pay') AND uid IS NOT NULL AND product.name IS NOT NULL), "
    "b AS (SELECT uid, category, product, min(time) AS t FROM s WHERE event = 'browse' GROUP BY ALL), "
    "c AS (SELECT b.uid, b.category, b.product, min(s.time) AS t FROM b LEFT JOIN s ON s.uid = b.uid AND s.product = b.product "
    "AND s.category IS NOT DISTINCT FROM b.category AND s.event = 'cart' AND s.time > b.t GROUP BY ALL), "
    "p AS (SELECT c.uid, c.category, c.product, c.t, min(s.time) AS paid FROM c LEFT JOIN s ON s.uid = c.uid AND s.product = c.product "
    "AND s.category IS NOT DISTINCT FROM c.category AND s.event = 'pay' AND s.time > c.t GROUP BY ALL) "
    "SELECT category, product, count(*) AS browsed, count(t) AS carted, count(paid) AS paid FROM p GROUP BY category, product"
)

LAUNCH_AUDIT_SQL = (
    f"{_EV}, i AS (SELECT ip, bool_or(province IS NOT NULL AND NOT regexp_full_match(province, {BLANK})) AS placed FROM ip_info GROUP BY ip), "
    "o AS (SELECT CAST(ev.pt AS DATE) AS day, CASE WHEN event IS DISTINCT FROM 'startup' THEN 'other event' "
    f"WHEN ev.ip IS NULL OR regexp_full_match(ev.ip, {BLANK}) THEN 'no address' WHEN i.ip IS NULL THEN 'unknown address' "
    "WHEN NOT i.placed THEN 'no province' ELSE 'counted' END AS outcome FROM ev LEFT JOIN i ON ev.ip = i.ip "
    "UNION ALL SELECT CAST(a.pt AS DATE), 'rejected' FROM access_log a "
    "WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.seq IS NOT DISTINCT FROM a.seq AND ev.pt IS NOT DISTINCT FROM a.pt)) "
    "SELECT day, outcome, count(*) AS lines FROM o GROUP BY day, outcome"
)

EVENT_WAREHOUSE_SQL = (
    f"{_EV}, o AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY deviceType, uid, product IS NULL, product.name, product.category, "
    "os, ip, nu, channel, time, event, net, device, version ORDER BY seq) = 1) "
    "SELECT o.*, CASE WHEN time >= -62135596800000 AND time < 253402300800000 THEN CAST(make_timestamp(time * 1000) AS DATE) END AS day, "
    "i.country, i.province, i.city, i.isp FROM o LEFT JOIN ip_info i ON o.ip = i.ip"
)

DEVICE_PROFILES_SQL = (
    f"{_EV} SELECT device, count(*) AS events, count(*) FILTER (WHERE event = 'startup') AS launches, count(DISTINCT uid) AS users, "
    "min(pt) AS first_seen, max(pt) AS last_seen, arg_max(struct_pack(v := uid), seq).v AS uid, arg_max(struct_pack(v := os), seq).v AS os, "
    "arg_max(struct_pack(v := channel), seq).v AS channel, arg_max(struct_pack(v := version), seq).v AS version "
    "FROM ev WHERE device IS NOT NULL GROUP BY device"
)
