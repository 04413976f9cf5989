"""Typed access to members of JSON message text.

A message is parsed once with ``from_json`` against a declared struct: members
read as text are STRING fields (a number arrives as its JSON text), and members
whose JSON type matters are VARIANT fields, which keep it (so a JSON string
can be told from a number). Text that is not a JSON object lands in a corrupt
record column. Everything stays in the JVM, in one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON integer kinds as the VARIANT type reports them.
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


CORRUPT = "_corrupt_record"
END = "_end"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_members(df: DataFrame, text: str, text_fields: list[str], typed_fields: list[str]) -> DataFrame:
    """Add one column per declared member of the JSON text in column ``text``.

    ``_corrupt_record`` holds the text when it is not exactly one well-formed JSON
    object. The text is parsed as the first of two elements of an array. The second
    holds a hash of the text, so it is found in its place only if the text neither ends
    the array nor adds elements. Follow it with
    :func:`computed_once`.
    """
    members = [f"`{name}` string" for name in text_fields] + [f"`{name}` variant" for name in typed_fields]
    schema = f"array<struct<{', '.join(m.replace('` ', '`: ') for m in [*members, f'`{END}` string'])}>>"
    seal = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{END}":"'), seal, F.lit('"}]'))
    parsed = F.from_json(listed, schema, STRICT_JSON)
    rows = df.select("*", parsed.alias("_parsed"), seal.alias("_seal"))
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))[END] == F.col("_seal"))
    one = F.when(whole, F.get("_parsed", F.lit(0)))
    return rows.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[one[name].alias(name) for name in [*text_fields, *typed_fields]],
        F.when(one.isNull(), F.col(text)).alias(CORRUPT),
    )


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed before any later filter.

    A filter such as "valid messages only" is otherwise pushed below the columns that it
    uses, so the parse runs once for the filter and again for the columns. Nothing is
    pushed below a one-element ``inline``.
    """
    return df.select(F.struct("*").alias("_row")).select(F.inline(F.array("_row")))


def is_object(text: Column) -> Column:
    """True when the text parsed as a JSON object (after :func:`with_members`)."""
    return text.isNotNull() & F.col(CORRUPT).isNull()


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT member: 'STRING', 'BIGINT', 'DECIMAL(7,2)',
    'VOID' (JSON null)...; NULL when the member is absent."""
    return F.schema_of_variant(value)


def variant_text(value: Column) -> Column:
    """A VARIANT member as text: strings as sent, numbers as their digits."""
    return F.try_variant_get(value, "$", "string")


def variant_decimal(value: Column, precision: int = 18, scale: int = 2) -> Column:
    """A JSON number or numeric string as DECIMAL, rounded half up; else NULL."""
    k = kind(value)
    is_number = F.lit(False)
    for prefix in NUMBER_PREFIXES:
        is_number = is_number | k.startswith(prefix)
    return F.when(is_number | (k == F.lit("STRING")), F.try_variant_get(value, "$", f"decimal({precision},{scale})"))
