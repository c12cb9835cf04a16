"""Column expressions that read and write app-event JSON lines.

A line is valid when, apart from surrounding JSON white space, it holds exactly one JSON
object whose known fields have the declared JSON types:

* text fields (`TEXT_FIELDS`) are JSON strings or null;
* `product` is an object or null, its `name` and `category` strings or null;
* `nu` (32-bit) and `time` (64-bit) are whole numbers, bare or quoted as optionally
  signed digits; absent or null they read as 0.

Unknown fields are ignored. Everything runs as built-in Spark expressions inside
whole-stage code generation: the line is parsed into a VARIANT value (see
`with_access_fields` for how trailing text is ruled out), and `schema_of_variant` on each
known field gives its JSON type, so a number in a text field or a fraction in `nu` is
caught exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text fields of an app event, in the order the event record declares them.
TEXT_FIELDS = ["deviceType", "uid", "os", "ip", "channel", "event", "net", "device", "version"]

# Column order of a parsed event (after seq and pt).
EVENT_FIELDS = [
    "deviceType", "uid", "product", "os", "ip", "nu", "channel", "time", "event", "net", "device", "version",
]

PRODUCT_TYPE = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("category", T.StringType())]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("deviceType", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("product", PRODUCT_TYPE),
        T.StructField("os", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("nu", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

_JSON_WS = "[ \\t\\n\\r]"
_JSON_WS_CHARS = " \t\n\r"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_DIGITS = r"^[+-]?[0-9]+\z"


# The sentinel appended after the line, as JSON text and as its parsed value, and the only
# way a line can spell it.
SENTINEL_JSON = ',"\\u0001"]'
_SENTINEL = "\x01"
_SENTINEL_ESCAPE = "\\u0001"


def _wrapped_twice(line: Column) -> Column:
    """Exact: nothing but white space follows the line's first JSON value.

    Wrapped as `[line]` the parse must hold exactly one element, and wrapped as
    `{"k":line}` it must succeed: trailing text would have to start with ',' (a second
    element) or with both ']' and '}' to close both wrappers, which it cannot.
    """
    w1 = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    w2 = F.try_parse_json(F.concat(F.lit('{"k":'), line, F.lit("}")))
    return w1.isNotNull() & w2.isNotNull() & F.variant_get(w1, "$[1]", "variant").isNull()


_TOP = [*TEXT_FIELDS, "nu", "time", "product"]
_TOP_STRUCT = "struct<" + ", ".join(f"`{n}`: variant" for n in _TOP) + ">"
_PRODUCT_STRUCT = "struct<`name`: variant, `category`: variant>"
VALID_COL = "__valid"


def event_col(name: str) -> str:
    """Name of the column that `with_access_fields` gives event field `name`."""
    return f"__e_{name}"


def with_access_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `__valid` and one `__e_<field>` column per event field, parsed from `line_col`.

    A variant parse reads the first JSON value and ignores what follows, so the line is
    parsed wrapped as `[line,"\\u0001"]`, which must give exactly two elements, the second
    the sentinel U+0001. Text trailing the object would close the array early (no second
    element), add elements (a third), or break the parse, unless it spells the sentinel
    itself, which JSON can only do with the escape `\\u0001`; the rare lines holding that
    escape take the exact check of `_wrapped_twice`. The object's known fields are read
    in one cast to a struct of variants, and each field's JSON type once. Work is staged
    in projections so each piece is computed once per line. Event columns are null on
    invalid lines.
    """
    line = F.col(line_col)
    trimmed = F.btrim(line, F.lit(_JSON_WS_CHARS))
    df = df.withColumn("__w", F.try_parse_json(F.concat(F.lit("["), line, F.lit(SENTINEL_JSON))))
    w = F.col("__w")
    quick = (
        w.isNotNull()
        & (F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
        & F.variant_get(w, "$[2]", "variant").isNull()
    )
    shape = trimmed.startswith("{") & F.when(~line.contains(_SENTINEL_ESCAPE), quick).otherwise(_wrapped_twice(line))
    df = df.withColumns({"__shape": F.coalesce(shape, F.lit(False)), "__s": F.try_variant_get(w, "$[0]", _TOP_STRUCT)})
    df = df.withColumn("__sp", F.try_variant_get(F.col("__s.product"), "$", _PRODUCT_STRUCT))
    subs = {n: F.col(f"__s.{n}") for n in _TOP}
    subs["product_name"] = F.col("__sp.name")
    subs["product_category"] = F.col("__sp.category")
    df = df.withColumns({f"__t_{k}": F.schema_of_variant(c) for k, c in subs.items()})

    def t(k: str) -> Column:
        return F.col(f"__t_{k}")

    def sub(k: str, sql_type: str) -> Column:
        return F.try_variant_get(subs[k], "$", sql_type)

    def absent(k: str) -> Column:
        return t(k).isNull() | (t(k) == "VOID")

    values: dict[str, Column] = {}
    oks: list[Column] = [F.col("__shape")]
    for k in [*TEXT_FIELDS, "product_name", "product_category"]:
        values[k] = F.when(t(k) == "STRING", sub(k, "string"))
        ok = absent(k) | (t(k) == "STRING")
        if k in TEXT_FIELDS:
            oks.append(ok)
        else:
            values[f"{k}_ok"] = ok
    for k, sql_type in (("nu", "int"), ("time", "bigint")):
        bare = F.when(t(k).isin(_INTEGER_TYPES), sub(k, sql_type))
        text = F.when(t(k) == "STRING", sub(k, "string"))
        quoted = F.when(text.rlike(_DIGITS), text.try_cast(sql_type))
        values[f"{k}_raw"] = F.coalesce(bare, quoted)
    df = df.withColumns({f"__x_{k}": c for k, c in values.items()})

    def x(k: str) -> Column:
        return F.col(f"__x_{k}")

    is_object = t("product").startswith("OBJECT")
    oks += [
        absent("nu") | x("nu_raw").isNotNull(),
        absent("time") | x("time_raw").isNotNull(),
        absent("product") | (is_object & x("product_name_ok") & x("product_category_ok")),
    ]
    valid = oks[0]
    for c in oks[1:]:
        valid = valid & c
    df = df.withColumn(VALID_COL, F.coalesce(valid, F.lit(False)))

    fields: dict[str, Column] = {n: x(n) for n in TEXT_FIELDS}
    fields["nu"] = F.when(absent("nu"), F.lit(0)).otherwise(x("nu_raw"))
    fields["time"] = F.when(absent("time"), F.lit(0).cast("bigint")).otherwise(x("time_raw"))
    fields["product"] = F.when(is_object, F.struct(x("product_name").alias("name"), x("product_category").alias("category")))
    out = df.withColumns({event_col(n): F.when(F.col(VALID_COL), fields[n]) for n in EVENT_FIELDS})
    scratch = [c for c in out.columns if c.startswith(("__t_", "__x_")) or c in ("__w", "__s", "__sp", "__shape")]
    return out.drop(*scratch)


def access_json(event_cols: dict[str, Column] | None = None) -> Column:
    """Serialise an event back to compact JSON, leaving out null and empty values.

    Keys follow EVENT_FIELDS. `nu` and `time` are always written as numbers. A product
    whose name and category are both missing is written as `{}`.
    """
    c = event_cols or {n: F.col(n) for n in EVENT_FIELDS}

    parts = []
    for name in EVENT_FIELDS:
        if name == "product":
            p = c["product"]
            inner = F.concat_ws(
                ",",
                _member_text("name", p["name"]),
                _member_text("category", p["category"]),
            )
            parts.append(F.when(p.isNotNull(), F.concat(F.lit('"product":{'), inner, F.lit("}"))))
        elif name in ("nu", "time"):
            parts.append(F.concat(F.lit(f'"{name}":'), F.coalesce(c[name], F.lit(0)).cast("string")))
        else:
            parts.append(_member_text(name, c[name]))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _member_text(key: str, value: Column) -> Column:
    """`"key":"value"` with JSON escaping, or null when value is null or empty."""
    quoted = F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(f'"{key}":'), quoted))
