"""JSON column functions: one parse per value, which also tells text that is not
one JSON object, and keeps what the text says about each field.

Texts of the usual form are parsed as they are.  Any other is parsed as an element of
an array, between a null and a mark that the text itself can't contain.  Text with
something after its object, several objects, or none then gives another array, where
a plain parse would take the first object and ignore the rest.

Names match case-sensitively, single quotes and NaN/Infinity are accepted, and a
field of the wrong JSON type becomes null while the others are kept.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENIENT = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}
# The name of the mark after a text.
END = "_end_of_text"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(payload: Column) -> Column:
    """Payload bytes as a string, or null when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(payload), payload.cast("string"))


def parse_objects(text: Column, schema: T.StructType, options: dict[str, str] = LENIENT) -> Column:
    """The object in ``text`` alone, or the objects in it between a null and the
    mark, as an array; null if the text is broken."""
    typed = not isinstance(schema[0].dataType, T.VariantType)
    own = last_values(text, schema) if typed else text
    whole = F.concat(F.lit("[null,"), own, F.lit(f',{{"{END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    if typed:
        whole = F.when(text.rlike(usual(schema)), F.concat(F.lit("["), text, F.lit("]"))).otherwise(whole)
    return F.from_json(whole, T.ArrayType(T.StructType([*schema, T.StructField(END, T.LongType())])), options)


def only_object(objects: Column) -> Column:
    """The object, if the text was exactly one; else null.  Bound to a variable, the
    text is parsed once."""

    def object_of(found: Column) -> Column:
        marked = (F.size(found) == 3) & F.get(found, F.lit(2))[END].isNotNull()
        return F.when(F.size(found) == 1, F.get(found, F.lit(0))).when(marked, F.get(found, F.lit(1)))

    return F.transform(F.array(objects), object_of)[0]


def _strings(schema: T.StructType) -> set[str]:
    return {f.name for f in schema if isinstance(f.dataType, T.StringType)}


def usual(schema: T.StructType) -> str:
    """A pattern of texts that typed parsing takes rightly: one object with names in
    order, each at most once, and no text where a number belongs."""
    bare, quoted = r"""[^,"'{}\[\]]++""", r'"[^"\\]*+"|'
    members = [rf'(?:"{f}": ?+(?:{quoted if f in _strings(schema) else ""}{bare}),? ?+)?+' for f in schema.fieldNames()]
    return r"^\{" + "".join(members) + r"\}\z"


def last_values(text: Column, schema: T.StructType) -> Column:
    """``text`` without the earlier values of a repeated name, which the parser would
    keep where the last is of the wrong type, and with null for texts such as "NaN",
    which it takes for numbers."""
    value = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^,{}\[\]"']*+)"""
    earlier = rf"""(?s)["']({"|".join(schema.fieldNames())})["']\s*:\s*{value}\s*,(?=.*["']\1["']\s*:)"""
    numbers = "|".join(f for f in schema.fieldNames() if f not in _strings(schema))
    worded = rf"""["']({numbers})["']\s*:\s*["'][-+]?(?:NaN|INF|Infinity)["']"""
    return F.regexp_replace(F.regexp_replace(text, earlier, ""), worded, '"$1":null')
