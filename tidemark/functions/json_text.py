"""JSON text in column expressions, with the shortest numbers that read back and ASCII characters only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(value: Column) -> Column:
    """The text in quotes; characters outside space to ~ become lower-case UTF-16 escapes."""

    def escaped(c: Column) -> Column:
        units = F.regexp_replace(F.lower(F.hex(F.encode(c, "UTF-16BE"))), "(.{4})", r"\\u$1")
        found = F.when(c.rlike("^[ -~]$") & ~c.isin('"', "\\"), c)
        for plain, short in SHORT_ESCAPES.items():
            found = found.when(c == plain, short)
        return found.otherwise(units)

    return F.concat(F.lit('"'), F.array_join(F.transform(F.split(value, ""), escaped), ""), F.lit('"'))


def json_double(value: Column) -> Column:
    """The fewest digits that read back as the same number, with an exponent below 0.0001 and from 1e16."""
    tries = [F.format_string(f"%.{digits - 1}e", F.abs(value)) for digits in (1, 15, 16, 17)]
    shortest = F.coalesce(*[F.when(t.try_cast("double") == F.abs(value), t) for t in tries])
    parts = F.array(F.struct(
        F.regexp_replace(F.regexp_replace(F.substring_index(shortest, "e", 1), r"\.", ""), "(?<=.)0+$", "").alias("digits"),
        F.substring_index(shortest, "e", -1).cast("int").alias("power"),
    ))

    def written(p: Column) -> Column:
        digits, power, size = p["digits"], p["power"], F.length(p["digits"])
        rest = F.substr(digits, F.lit(2))
        exponent = F.concat(F.when(power < 0, "e-").otherwise("e+"), F.format_string("%02d", F.abs(power)))
        return (
            F.when((power < -4) | (power >= 16), F.concat(F.left(digits, F.lit(1)), F.when(size > 1, F.concat(F.lit("."), rest)).otherwise(""), exponent))
            .when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
            .when(size <= power + 1, F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit(".0")))
            .otherwise(F.concat(F.left(digits, power + 1), F.lit("."), F.substr(digits, power + 2)))
        )

    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    size = F.when(F.abs(value) == float("inf"), "Infinity").when(F.isnan(value), "NaN").otherwise(F.transform(parts, written)[0])
    return F.when(value.isNotNull(), F.concat(sign, size))


def json_value(value: Column, kind: T.DataType) -> Column:
    """JSON of a text, a number or an array of them; NULL is null."""
    if isinstance(kind, T.ArrayType):
        items = F.transform(value, lambda v: json_value(v, kind.elementType))
        text = F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    elif isinstance(kind, T.StringType):
        text = json_string(value)
    else:
        text = json_double(value) if isinstance(kind, T.DoubleType) else value.cast("string")
    return F.coalesce(text, F.lit("null"))


def json_object(schema: T.StructType) -> Column:
    """One JSON object with the columns of ``schema`` in order, separated by comma and space."""
    fields = [F.concat(json_string(F.lit(f.name)), F.lit(": "), json_value(F.col(f.name), f.dataType)) for f in schema]
    return F.concat(F.lit("{"), F.concat_ws(", ", *fields), F.lit("}"))
