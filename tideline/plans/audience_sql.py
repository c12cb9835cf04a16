"""Reference SQL (DuckDB dialect) for the jobs on active users, people and related products."""

from tideline.plans.behaviour_sql import BLANK
from tideline.plans.clickstream_sql import VALID_EVENTS_SQL

_EV = f"WITH RECURSIVE ev AS ({VALID_EVENTS_SQL})"

DAILY_ACTIVE_USERS_SQL = (
    f"{_EV}, e AS (SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, ev.*, CASE WHEN NOT regexp_full_match(i.province, {BLANK}) THEN i.province END AS province "
    "FROM ev LEFT JOIN ip_info i ON ev.ip = i.ip WHERE time > 0 AND time < 253402300800000), "
    "d AS (SELECT 'all' AS dimension, NULL AS value, * FROM e UNION ALL SELECT 'os', os, * FROM e UNION ALL SELECT 'version', version, * FROM e "
    "UNION ALL SELECT 'channel', channel, * FROM e UNION ALL SELECT 'province', province, * FROM e) "
    "SELECT day, dimension, value, count(*) AS events, count(*) FILTER (WHERE event = 'startup') AS launches, count(DISTINCT device) AS devices, "
    "count(DISTINCT uid) AS users, count(DISTINCT uid) FILTER (WHERE nu = 1) AS new_users FROM d GROUP BY day, dimension, value"
)

# Users reach one another over shared devices, one device further each turn.
PERSON_GROUPS_SQL = (
    f"{_EV}, p AS MATERIALIZED (SELECT DISTINCT uid, device FROM ev WHERE NOT regexp_full_match(uid, {BLANK}) AND NOT regexp_full_match(device, {BLANK})), "
    "t AS MATERIALIZED (SELECT DISTINCT a.uid AS a, b.uid AS b FROM p a JOIN p b ON a.device = b.device), "
    "r(uid, person) USING KEY (uid) AS (SELECT uid, min(uid) FROM p GROUP BY uid UNION "
    "SELECT t.b, min(r.person) FROM r JOIN t ON t.a = r.uid JOIN recurring.r AS old ON old.uid = t.b WHERE r.person < old.person GROUP BY t.b) "
    "SELECT 'user' AS kind, uid AS id, person FROM r UNION ALL SELECT 'device', device, min(person) FROM p JOIN r ON p.uid = r.uid GROUP BY device"
)

RELATED_PRODUCTS_SQL = (
    f"{_EV}, u AS MATERIALIZED (SELECT DISTINCT uid, product.category AS category, product.name AS product FROM ev "
    "WHERE event IS DISTINCT FROM 'startup' AND uid IS NOT NULL AND product.name IS NOT NULL), "
    "n AS (SELECT category, product, count(*) AS users FROM u GROUP BY ALL), "
    "c AS (SELECT a.category, a.product, b.category AS other_category, b.product AS other_product, count(*) AS common FROM u a JOIN u b ON a.uid = b.uid "
    "AND (a.category, a.product) IS DISTINCT FROM (b.category, b.product) GROUP BY ALL), "
    "s AS (SELECT c.*, common / (n.users + m.users - common) AS similarity FROM c "
    "JOIN n ON n.product = c.product AND n.category IS NOT DISTINCT FROM c.category "
    "JOIN n m ON m.product = c.other_product AND m.category IS NOT DISTINCT FROM c.other_category), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category, product ORDER BY similarity DESC, other_category NULLS FIRST, other_product) AS INTEGER) AS rank FROM s) "
    "SELECT category, product, rank, other_category, other_product, common, similarity FROM r WHERE rank <= 3"
)
