"""Text forms of content values, composite keys and slot ids.

Every lookup value and key is a string.  The rendering rules are fixed so
that a lookup reads the same whatever the source types:

* integers plain, decimals with their declared scale (``65.10``),
* doubles in their shortest form with at least one decimal (``4.0``),
* dates ``yyyy-MM-dd``, timestamps as UTC wall-clock text,
* strings unchanged, null kept as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotweave.functions.timezones import utc_wall_clock

# The content column whose text is lower-cased before keys and values are built.
LOCALE_COLUMN = "locale"


def lower_locale(locale: Column | str) -> Column:
    """Lower-case a locale; other characters, spaces included, are kept."""
    c = F.col(locale) if isinstance(locale, str) else locale
    return F.lower(c)


def _double_text(c: Column) -> Column:
    # Spark prints doubles of 1e7 and above in scientific notation; whole
    # numbers below 1e15 are written out in full with one decimal instead.
    plain = c.cast("string")
    whole = (F.abs(c) < F.lit(1e15)) & (c == F.floor(c))
    return F.when(F.instr(plain, "E") > 0, F.when(whole, c.cast("decimal(38,1)").cast("string")).otherwise(plain)).otherwise(plain)


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Render a column of the given type as lookup text; null stays null."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _double_text(c.cast("double"))
    if isinstance(data_type, T.TimestampType):
        return utc_wall_clock(c).cast("string")
    return c.cast("string")


def column_text(df_schema: T.StructType, name: str) -> Column:
    """Lookup text of the named column of a content table.

    ``name`` must be the column's exact name in ``df_schema``.  The locale
    column is lower-cased, as keys and values are built from its lower form.
    """
    field = df_schema[name]
    text = value_text(F.col(f"`{name}`"), field.dataType)
    if name.lower() == LOCALE_COLUMN:
        text = lower_locale(text)
    return text


def composite_key(*parts: Column, separator: str = "") -> Column:
    """Join key texts in order; null if any part is null.

    With the default empty separator, parts (1, 23) and (12, 3) give the
    same key; this is the published key format.
    """
    if not parts:
        return F.lit(None).cast("string")
    if separator == "":
        return F.concat(*parts)
    joined = F.concat_ws(separator, *parts)
    return F.when(F.greatest(*[p.isNull().cast("int") for p in parts]) == 0, joined)


def slot_id(module_id: Column, table_name: Column, key_cols: Column, var_position: Column) -> Column:
    """Slot identifier: module, table, key names and position run together.

    Empty key names add nothing; a null module or position prints as 'None'.
    """
    return F.concat(
        F.coalesce(module_id.cast("string"), F.lit("None")),
        table_name,
        F.coalesce(F.array_join(key_cols, ""), F.lit("")),
        F.coalesce(var_position.cast("string"), F.lit("None")),
    )
