"""Parsers for the raw inputs: app-event JSON lines, traffic lines, socket lines, balances, CSV.

Every parser is a DataFrame -> DataFrame transform built from Spark expressions, so the
work stays in whole-stage code generation and filters downstream of it push through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.access_json import EVENT_FIELDS, SENTINEL_JSON, VALID_COL, event_col, with_access_fields
from tideline.functions.text import java_trim, split_dropping_trailing

def classify_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Attach the validity flag and typed event fields to each access line (see access_json)."""
    return with_access_fields(lines, line_col)


def _rows_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows where `cond` holds, as `cols`, with every column computed once.

    Selecting through a zero-or-one element array, rather than a filter, keeps Catalyst
    from pushing the condition below the parse (which would run the parse twice).
    """
    row = F.struct(*cols)
    return df.select(F.explode(F.when(cond, F.array(row))).alias("__row")).select("__row.*")


def valid_events(
    classified: DataFrame, keep: tuple[str, ...] = ("seq", "pt"), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Typed event rows of the valid lines: `keep` columns, then the event fields.

    With `fields`, only those event fields are extracted (validity still checks every
    field), which saves work for jobs that read a few of them.
    """
    wanted = [n for n in EVENT_FIELDS if fields is None or n in fields]
    cols = [F.col(c) for c in keep] + [F.col(event_col(n)).alias(n) for n in wanted]
    return _rows_where(classified, F.col(VALID_COL), cols)


def rejected_lines(classified: DataFrame, keep: tuple[str, ...] = ("seq", "pt"), line_col: str = "line") -> DataFrame:
    """The quarantined lines: `keep` columns and the raw line."""
    return _rows_where(classified, ~F.col(VALID_COL), [F.col(c) for c in (*keep, line_col)])


def launches_and_rejected(classified: DataFrame, fields: tuple[str, ...], line_col: str = "line") -> DataFrame:
    """Launches with their event `fields`, and rejected lines with their raw text, told apart by `kind`."""
    valid = F.col(VALID_COL)
    kind = F.when(~valid, "rejected").when(F.col(event_col("event")) == "startup", "launch")
    values = [F.col(event_col(n)).alias(n) for n in fields]
    return _rows_where(classified, kind.isNotNull(), [F.col("seq"), F.col("pt"), *values, F.when(~valid, F.col(line_col)).alias("line"), kind.alias("kind")])


def parse_access_log(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "pt"), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Valid app events of an access-line table, one row per valid line."""
    return valid_events(classify_access_lines(lines, line_col), keep, fields)


def _fail_unless(ok: Column, message: str) -> Column:
    """Evaluates to true, or fails the query with `message` when `ok` is false or null."""
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))


def parse_traffic_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Split `time,domain,traffic` lines into (time bigint, domain string, traffic double).

    Pieces are split at every comma (trailing empty pieces dropped), trimmed of characters
    at or below U+0020, and only the first three are used. A line with fewer than three
    pieces or an unparsable time or traffic fails the query.
    """
    pieces = split_dropping_trailing(F.col(line_col), ",")
    t = java_trim(F.get(pieces, 0))
    d = java_trim(F.get(pieces, 1))
    v = java_trim(F.get(pieces, 2))
    time = F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))
    traffic = v.try_cast("double")
    ok = (F.size(pieces) >= 3) & time.isNotNull() & traffic.isNotNull()
    return (
        lines.select(*keep, time.alias("time"), d.alias("domain"), traffic.alias("traffic"), ok.alias("__ok"))
        .where(_fail_unless(F.col("__ok"), "unparsable traffic log line"))
        .drop("__ok")
    )


def parse_integer_line(c: Column, what: str = "number line") -> Column:
    """A whole line as a 64-bit integer (optional leading minus, no padding); fails otherwise."""
    n = F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))
    return F.when(_fail_unless(n.isNotNull(), f"unparsable {what}"), n)


def parse_pair_line(c: Column, first: str, second: str, what: str) -> tuple[Column, Column]:
    """First two comma pieces of a line, unparsed; fails when there are fewer than two."""
    pieces = split_dropping_trailing(c, ",")
    ok = _fail_unless(F.size(pieces) >= 2, f"{what} line with fewer than two fields")
    return F.when(ok, F.get(pieces, 0)).alias(first), F.when(ok, F.get(pieces, 1)).alias(second)


def parse_timed_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "pt")) -> DataFrame:
    """`<epoch ms>,<word>` lines into (ms bigint, word string)."""
    ms_text, word = parse_pair_line(F.col(line_col), "ms_text", "word", "timed word")
    ms = F.when(ms_text.rlike(r"^-?[0-9]+\z"), ms_text.try_cast("bigint"))
    return lines.select(*keep, F.when(_fail_unless(ms.isNotNull(), "unparsable timed word time"), ms).alias("ms"), word)


def parse_game_sales(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "pt")) -> DataFrame:
    """`<platform>,<game>` lines into (platform, game)."""
    platform, game = parse_pair_line(F.col(line_col), "platform", "game", "game sale")
    return lines.select(*keep, platform, game)


def parse_numbers(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq", "pt")) -> DataFrame:
    """Bare integer lines into `n bigint`."""
    return lines.select(*keep, parse_integer_line(F.col(line_col)).alias("n"))


def parse_balances(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("partition", "offset", "ts")) -> DataFrame:
    """Balance JSON messages into (userId, type, balance decimal(18,2), unitId).

    Absent integers read as 0 and an absent balance as null. A message that is not one JSON
    object with these types fails the query, whatever columns or rows the query goes on to use:
    text after the object, fractions in the integer fields and numbers out of range included.
    """
    both = F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit(SENTINEL_JSON)))
    v = F.try_variant_get(both, "$[0]", "variant")
    alone = (
        (F.try_variant_get(both, "$[1]", "string") == "\x01")
        & F.try_variant_get(both, "$[2]", "variant").isNull()
        & ~F.contains(F.col(value_col), F.lit("\\u0001"))
    )

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")), F.lit("VOID"))

    def whole(path: str, to: str) -> tuple[Column, Column]:
        n = F.try_variant_get(v, path, to)
        return n, (kind(path) == "VOID") | (kind(path).isin("BIGINT", "STRING") & n.isNotNull())

    user, user_ok = whole("$.userId", "bigint")
    typ, typ_ok = whole("$.type", "int")
    unit, unit_ok = whole("$.unitId", "int")
    bal = F.try_variant_get(v, "$.balance", "string").try_cast("decimal(18,2)")
    ok = alone & F.schema_of_variant(v).startswith("OBJECT") & user_ok & typ_ok & unit_ok & ((kind("$.balance") == "VOID") | bal.isNotNull())
    zero = F.lit(0)
    cols = [F.coalesce(user, zero.cast("bigint")).alias("userId"), F.coalesce(typ, zero).alias("type"), bal.alias("balance"), F.coalesce(unit, zero).alias("unitId")]
    return _rows_where(messages, _fail_unless(ok, "unparsable balance message"), [*map(F.col, keep), *cols])


LEDGER_COLUMNS = ["aid", "aType", "jType", "cAmount", "dAmount", "seq", "bal", "unitId"]


def parse_csv_lines(lines: DataFrame, columns: list[str], line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse CSV record lines into text columns by a declared schema.

    Fields are comma-separated; a double-quoted field may hold commas, and a doubled quote
    inside it stands for one quote. An empty unquoted field is null; nothing is trimmed.
    Empty lines give no row. Header lines must be removed by the caller.
    """
    field = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
    pattern = "^" + ",".join([field] * len(columns)) + r"\z"
    nonempty = lines.where(F.col(line_col) != "")
    out = []
    for i, name in enumerate(columns, start=1):
        raw = F.regexp_extract(F.col(line_col), pattern, i)
        quoted = raw.startswith('"')
        unq = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
        out.append(F.when(quoted, unq).when(raw != "", raw).alias(name))
    matched = F.col(line_col).rlike(pattern)
    return nonempty.select(*keep, *out, matched.alias("__ok")).where(
        _fail_unless(F.col("__ok"), "malformed CSV record")
    ).drop("__ok")
