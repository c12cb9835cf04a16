"""Reference SQL (DuckDB dialect) for the word, traffic, socket-feed, balance, keyed and
relational jobs, over tables named as in the data folder.

Each constant states what one job returns in plain SQL over the raw tables, written
independently of the Spark plans; tests run it on DuckDB and compare the results.
"""

# Java white space as a character class (Unicode space separators except the no-break
# spaces, plus tab..carriage return and U+001C..U+001F).
WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{205F}\\x{3000}]"


def split_sql(col: str, sep: str) -> str:
    """Split at every `sep`, dropping trailing empty pieces (one empty piece for '')."""
    esc = "\\\\" + sep if sep in ".+*?()[]{}|^$" else sep
    stripped = f"regexp_replace({col}, '({esc})+$', '')"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{sep}') END"
    )


RECORDS = 'records AS (SELECT DISTINCT ON (partition, "offset") * FROM word_feed)'
TOKENS = f"tokens AS (SELECT unnest({split_sql('value', ',')}) AS word FROM records WHERE value IS NOT NULL)"
WORDS = f"WITH {RECORDS}, {TOKENS}"

WORD_COUNT_SQL = f"{WORDS} SELECT word, count(*)::BIGINT AS count FROM tokens WHERE NOT regexp_full_match(word, '{WS}*') GROUP BY word"
HASH_SINK_PAIR_SQL = f"{WORDS} SELECT 'word-count' AS key, word AS field, count(*)::VARCHAR AS value FROM tokens GROUP BY word"
KEYED_REDUCE_SQL = f"{WORDS} SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word"
MESSAGE_COUNT_SQL = f"WITH {RECORDS} SELECT value, count(*)::BIGINT AS count FROM records WHERE value IS NOT NULL GROUP BY value"
TUMBLING_WORD_COUNT_SQL = (
    f"WITH {RECORDS}, t AS (SELECT epoch_us(ts) - epoch_us(ts) % 10000000 AS ws, unnest({split_sql('value', ' ')}) AS word "
    "FROM records WHERE value IS NOT NULL) "
    "SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, word, count(*)::BIGINT AS count "
    "FROM t GROUP BY ws, word"
)
TEXT_SINK_SQL = f"SELECT '(' || word || ',' || count::VARCHAR || ')' AS line FROM ({WORD_COUNT_SQL})"
ROUTE_BY_KEY_SQL = (
    f"{WORDS} SELECT word, (CASE word WHEN 'java' THEN 1 WHEN 'python' THEN 2 WHEN 'golang' THEN 3 "
    f"WHEN 'PHP' THEN 4 WHEN 'c++' THEN 5 ELSE 0 END)::INTEGER AS partition FROM tokens WHERE NOT regexp_full_match(word, '{WS}*')"
)
UNION_ALL_SQL = f"WITH {RECORDS} SELECT value FROM records UNION ALL SELECT value FROM kv_rows"
KAFKA_SOURCE_SQL = f'WITH {RECORDS} SELECT partition, "offset", ts, key, value FROM records'

# Traffic lines: pieces trimmed of characters at or below U+0020.
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_PIECES = f"p AS (SELECT seq, {split_sql('line', ',')} AS pc FROM traffic_log)"
PARSE_TRAFFIC_LOG_SQL = (
    f"WITH {_PIECES} SELECT seq, CAST({_TRIM.format(x='pc[1]')} AS BIGINT) AS time, {_TRIM.format(x='pc[2]')} AS domain, "
    f"CAST({_TRIM.format(x='pc[3]')} AS DOUBLE) AS traffic FROM p"
)
FILTER_DOMAIN_SQL = f"SELECT * FROM ({PARSE_TRAFFIC_LOG_SQL}) WHERE domain = 'mall.example.com'"
FILTER_CONTAINS_SQL = (
    f"WITH {_PIECES}, e AS (SELECT seq, unnest(range(0, len(pc))) AS pos, pc FROM p) "
    "SELECT seq, pos::INTEGER AS pos, pc[pos + 1] AS token FROM e WHERE contains(pc[pos + 1], '.com')"
)
TRAFFIC_BY_DOMAIN_SQL = (
    f"SELECT domain, arg_min(time, seq)::VARCHAR AS date, sum(traffic) AS total FROM ({PARSE_TRAFFIC_LOG_SQL}) GROUP BY domain"
)
RUNNING_TOTAL_SQL = (
    f"SELECT seq, domain, sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    f"AS running_total FROM ({PARSE_TRAFFIC_LOG_SQL})"
)

NUMBERS = "nums AS (SELECT seq, pt, CAST(line AS BIGINT) AS n FROM number_feed)"
FILTER_MULTIPLES_SQL = f"WITH {NUMBERS} SELECT seq, n FROM nums WHERE n % 3 = 0"
CONNECT_MAP_SQL = (
    f"WITH {NUMBERS} SELECT 'number' AS source, seq AS id, n % 2 = 0 AS flag FROM nums "
    "UNION ALL SELECT 'text', id, COALESCE(lower(value) = 'true', false) FROM kv_rows"
)
TUMBLING_GLOBAL_SUM_SQL = (
    f"WITH {NUMBERS}, b AS (SELECT epoch_us(pt) - epoch_us(pt) % 1000000 AS ws, n FROM nums) "
    "SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 1000000) AS window_end, sum(n)::BIGINT AS total FROM b GROUP BY ws"
)
SESSION_GLOBAL_SUM_SQL = (
    f"WITH {NUMBERS}, o AS (SELECT epoch_us(pt) AS us, n, lag(epoch_us(pt)) OVER (ORDER BY pt, seq) AS prev FROM nums), "
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR us - prev > 1000000 THEN 1 ELSE 0 END) OVER (ORDER BY us, prev NULLS FIRST "
    "ROWS UNBOUNDED PRECEDING) AS sid FROM o) "
    "SELECT make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 1000000) AS session_end, sum(n)::BIGINT AS total "
    "FROM s GROUP BY sid"
)
_SALES = "sales AS (SELECT pt, string_split(line, ',')[1] AS platform, string_split(line, ',')[2] AS game FROM game_sales)"
BEST_SELLER_SQL = (
    f"WITH {_SALES}, w AS (SELECT platform, game, epoch_us(pt) - epoch_us(pt) % 1000000 - k * 1000000 AS ws "
    "FROM sales, range(0, 5) r(k)), c AS (SELECT ws, platform, game, count(*)::BIGINT AS count FROM w GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY ws, platform ORDER BY count DESC, game) AS rn FROM c) "
    "SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, platform, game, count FROM r WHERE rn = 1"
)

TIMED = (
    "tw AS (SELECT seq, CAST(string_split(line, ',')[1] AS BIGINT) AS ms, string_split(line, ',')[2] AS word, "
    "max(CAST(string_split(line, ',')[1] AS BIGINT)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m "
    "FROM timed_words)"
)
PARSE_STREAM_RECORDS_SQL = (
    "SELECT 'timed_words' AS source, seq, pt, CAST(string_split(line, ',')[1] AS BIGINT) AS ms, string_split(line, ',')[2] AS word, "
    "NULL::VARCHAR AS platform, NULL::VARCHAR AS game, NULL::BIGINT AS n FROM timed_words UNION ALL "
    "SELECT 'game_sales', seq, pt, NULL, NULL, string_split(line, ',')[1], string_split(line, ',')[2], NULL FROM game_sales UNION ALL "
    "SELECT 'number_feed', seq, pt, NULL, NULL, NULL, NULL, CAST(line AS BIGINT) FROM number_feed"
)
WATERMARK_DROP_LATE_SQL = (
    f"WITH {TIMED} SELECT seq, make_timestamp(ms * 1000) AS ts, word, make_timestamp((m - 1000 - 1) * 1000) AS watermark FROM tw"
)


def _tumbling(delay_ms: int, lateness_ms: int = 0) -> str:
    return (
        f"WITH {TIMED}, k AS (SELECT word, ms - (ms % 3000 + 3000) % 3000 AS ws FROM tw "
        f"WHERE m IS NULL OR ms - (ms % 3000 + 3000) % 3000 + 3000 + {lateness_ms} > m - {delay_ms}) "
        "SELECT word, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end, "
        "count(*)::BIGINT AS count FROM k GROUP BY word, ws"
    )


TUMBLING_EVENT_COUNT_SQL = _tumbling(1000)
MONOTONIC_WATERMARK_SQL = _tumbling(0)
ALLOWED_LATENESS_SQL = _tumbling(1000, 1000 * 1000)
SLIDING_EVENT_COUNT_SQL = (
    f"WITH {TIMED}, w AS (SELECT word, ms, m, ms - (ms % 500 + 500) % 500 - k * 500 AS ws FROM tw, range(0, 6) r(k)) "
    "SELECT word, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end, count(*)::BIGINT AS count "
    "FROM w WHERE ws + 3000 > ms AND (m IS NULL OR ws + 3000 > m - 1000) GROUP BY word, ws"
)
LATE_RECORDS_SQL = (
    f"WITH {TIMED} SELECT seq, ms, word, m AS max_seen_ms FROM tw "
    "WHERE m IS NOT NULL AND ms - (ms % 3000 + 3000) % 3000 + 3000 <= m - 1000"
)
SESSION_EVENT_COUNT_SQL = (
    f"WITH {TIMED}, k AS (SELECT word, ms, lag(ms) OVER (PARTITION BY word ORDER BY ms) AS prev FROM tw "
    "WHERE m IS NULL OR ms + 1000 > m - 1000), "
    "s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ms - prev > 1000 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY word ORDER BY ms, prev NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sid FROM k) "
    "SELECT word, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp((max(ms) + 1000) * 1000) AS session_end, "
    "count(*)::BIGINT AS count FROM s GROUP BY word, sid"
)

BALANCES = (
    'SELECT partition, "offset", ts, COALESCE(CAST(json_extract(value, \'$.userId\') AS BIGINT), 0) AS userId, '
    "COALESCE(CAST(json_extract(value, '$.type') AS INTEGER), 0) AS type, "
    "CAST(json_extract_string(value, '$.balance') AS DECIMAL(18,2)) AS balance, "
    "COALESCE(CAST(json_extract(value, '$.unitId') AS INTEGER), 0) AS unitId "
    'FROM (SELECT DISTINCT ON (partition, "offset") * FROM balance_feed)'
)
ASSETS = f"assets AS (SELECT * FROM ({BALANCES}) WHERE type = 1)"
BALANCE_HISTORY_SQL = (
    f"WITH m AS (SELECT * FROM ({BALANCES}) WHERE balance IS NOT NULL "
    'QUALIFY row_number() OVER (PARTITION BY userId, type, ts ORDER BY partition DESC, "offset" DESC) = 1), '
    "c AS (SELECT * FROM m QUALIFY (balance, unitId) IS DISTINCT FROM lag((balance, unitId)) OVER (PARTITION BY userId, type ORDER BY ts)) "
    "SELECT userId, type, balance, unitId, ts AS valid_from, lead(ts) OVER (PARTITION BY userId, type ORDER BY ts) AS valid_to FROM c"
)
ASSET_BALANCES_SQL = f"WITH {ASSETS} SELECT * FROM assets"
TUMBLING_MIN_BALANCE_SQL = (
    f"WITH {ASSETS}, b AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 1000000 AS ws FROM assets WHERE balance IS NOT NULL) "
    "SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 1000000) AS window_end, userId, min(balance) AS balance, "
    'arg_min(unitId, (epoch_us(ts), partition, "offset")) AS unitId FROM b GROUP BY ws, userId'
)
LOWEST_BALANCES_SQL = (
    f"WITH {ASSETS}, b AS (SELECT unitId, epoch_us(ts) - epoch_us(ts) % 1000000 AS ws, userId, min(balance) AS balance "
    "FROM assets WHERE balance IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY unitId, ws ORDER BY balance, userId) AS rank FROM b) "
    "SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 1000000) AS window_end, unitId, rank::INTEGER AS rank, userId, balance "
    "FROM r WHERE rank <= 3"
)

KEYED = (
    "kv AS (SELECT seq, key, v, row_number() OVER w AS rn, sum(v) OVER w AS s FROM keyed_values WHERE v IS NOT NULL "
    "WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
)
RUNNING_AVERAGE_SQL = f"WITH {KEYED} SELECT seq, key, s / rn AS avg FROM kv WHERE rn > 1"
RUNNING_AVERAGE_ROUNDED_SQL = (
    f"WITH {KEYED} SELECT seq, key, CASE WHEN rn = 1 THEN v::DOUBLE "
    "ELSE (sign(s) * ((abs(s)::HUGEINT * 200 + rn) // (2 * rn)))::DOUBLE / 100.0 END AS avg FROM kv"
)
PAIR_AVERAGE_SQL = (
    f"WITH {KEYED} SELECT max(seq) AS seq, key, trunc(sum(v) / 2)::BIGINT AS avg FROM kv "
    "GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2"
)
COUNT_WINDOW_SQL = (
    f"WITH {KEYED} SELECT key, ((rn - 1) // 3)::BIGINT AS window_index, min(seq) AS first_seq, max(seq) AS last_seq, "
    "sum(v)::BIGINT AS total FROM kv GROUP BY key, (rn - 1) // 3 HAVING count(*) = 3"
)

JDBC_SCAN_SQL = "SELECT id, value FROM kv_rows"
TABLE_MESSAGE_COUNT_SQL = (
    "WITH c AS (SELECT value, count(*)::BIGINT AS count FROM kv_rows WHERE value IS NOT NULL GROUP BY value) "
    "SELECT COALESCE(t.value, c.value) AS value, COALESCE(c.count, t.count)::BIGINT AS count "
    "FROM word_totals t FULL OUTER JOIN c ON t.value = c.value"
)
JDBC_UPSERT_SQL = (
    f"WITH c AS ({WORD_COUNT_SQL}) SELECT COALESCE(t.value, c.word) AS value, COALESCE(c.count, t.count)::BIGINT AS count "
    "FROM word_totals t FULL OUTER JOIN c ON t.value = c.word"
)
_LEDGER_COLS = ["aid", "aType", "jType", "cAmount", "dAmount", "seq", "bal", "unitId"]
_FIELD = '("(?:[^"]|"")*"|[^,]*)'
_LEDGER_RE = "^" + ",".join([_FIELD] * 8) + "$"
LEDGER_RECORDS_SQL = (
    "WITH l AS (SELECT line_no, line FROM ledger_csv WHERE line_no > (SELECT min(line_no) FROM ledger_csv) AND line <> ''), "
    f"f AS (SELECT line_no, regexp_extract(line, '{_LEDGER_RE}', {list(_LEDGER_COLS)}) AS r FROM l) SELECT line_no, "
    + ", ".join(
        f"CASE WHEN starts_with(r.{c}, '\"') THEN replace(r.{c}[2:-2], '\"\"', '\"') WHEN r.{c} <> '' THEN r.{c} END AS {c}"
        for c in _LEDGER_COLS
    )
    + " FROM f"
)
CSV_LEDGER_SCAN_SQL = f"SELECT * EXCLUDE (line_no) FROM ({LEDGER_RECORDS_SQL})"


def _amount_sql(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '', 'g')"


_WHOLE, _MONEY = "'[+]?[0-9]+'", "'[+-]?[0-9]+([.][0-9]{1,2})?'"
LEDGER_RECONCILE_SQL = (
    f"WITH r AS (SELECT line_no, aid, {_amount_sql('seq')} AS n, {_amount_sql('cAmount')} AS c, {_amount_sql('dAmount')} AS d, {_amount_sql('bal')} AS b FROM ({LEDGER_RECORDS_SQL})), "
    f"t AS (SELECT line_no, aid, TRY_CAST(n AS BIGINT) AS n, TRY_CAST(c AS DECIMAL(18,2)) AS c, TRY_CAST(d AS DECIMAL(18,2)) AS d, TRY_CAST(b AS DECIMAL(18,2)) AS b FROM r "
    f"WHERE aid IS NOT NULL AND regexp_full_match(n, {_WHOLE}) AND regexp_full_match(c, {_MONEY}) AND regexp_full_match(d, {_MONEY}) AND regexp_full_match(b, {_MONEY})), "
    "u AS (SELECT * FROM t WHERE n > 0 QUALIFY row_number() OVER (PARTITION BY aid, n ORDER BY line_no DESC) = 1), "
    "p AS (SELECT *, lag(n) OVER w AS pn, lag(b) OVER w AS pb FROM u WINDOW w AS (PARTITION BY aid ORDER BY n)) "
    "SELECT aid, count(*) AS entries, sum(c) AS c_total, sum(d) AS d_total, arg_max(b, n) AS balance, max(n) - count(*) AS missing, "
    "count(*) FILTER (WHERE (n = 1 AND b <> d - c) OR (n > 1 AND pn = n - 1 AND b <> pb + d - c)) AS wrong FROM p GROUP BY aid"
)

_TOKEN_ROWS = (
    f'WITH {RECORDS}, s AS (SELECT partition, "offset", {split_sql("value", ",")} AS arr FROM records WHERE value IS NOT NULL) '
    'SELECT partition, "offset", unnest(range(len(arr)))::INTEGER AS pos, unnest(arr) AS word FROM s'
)
EXPLODE_TOKENS_SQL = _TOKEN_ROWS
FILTER_NOT_BLANK_SQL = f"SELECT * FROM ({_TOKEN_ROWS}) WHERE NOT regexp_full_match(word, '{WS}*')"
JDBC_QUERY_SQL = "SELECT value FROM word_totals WHERE count > 0"
TEXT_SCAN_SQL = f"WITH {RECORDS} SELECT value FROM records WHERE value IS NOT NULL"
LIVE_LINE_STREAM_SQL = "SELECT line FROM timed_words"

EVENT_WINDOWS_SQL = (
    f"SELECT a.word, a.window_start, a.window_end, COALESCE(t.count, 0)::BIGINT AS first_count, a.count "
    f"FROM ({ALLOWED_LATENESS_SQL}) a LEFT JOIN ({TUMBLING_EVENT_COUNT_SQL}) t ON a.word = t.word AND a.window_start = t.window_start"
)
RUNNING_VALUES_SQL = (
    f"WITH {KEYED} SELECT seq, key, rn::BIGINT AS n, s::BIGINT AS total, s / rn AS avg, "
    "(sign(s) * ((abs(s)::HUGEINT * 200 + rn) // (2 * rn)))::DOUBLE / 100.0 AS avg_rounded, "
    "CASE WHEN rn % 2 = 0 THEN trunc((v + lag(v) OVER (PARTITION BY key ORDER BY seq)) / 2)::BIGINT END AS pair_avg FROM kv"
)
