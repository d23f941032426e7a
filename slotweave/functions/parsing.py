"""Column expressions that read variable definitions.

A definition has two small text formats::

    var_source     <ignored>|<table>.<key>[;<table>.<key>]...[|<ignored>]
    var_structure  free text with %%<prefix>.<column>%% placeholders

Nothing is trimmed and matching is case-sensitive.  Anything after a second
dot is ignored.  All functions here are built-in Spark expressions, so they
stay inside the JVM and inside whole-stage code generation; the array work
uses higher-order functions, which are interpreted but never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder prefixes that name the recipient rather than a content table.
DEFAULT_SKIP_PREFIXES = ("traveler",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _second_dotted_part(text: Column) -> Column:
    """Text between the first and second '.', to the end if there is no
    second one; null when the text has no '.'."""
    after_dot = F.substring(text, F.instr(text, ".") + 1, F.lit(2**31 - 1))
    return F.when(F.instr(text, ".") > 0, F.substring_index(after_dot, ".", 1))


def source_segment(var_source: Column | str) -> Column:
    """The text after the first '|' up to the next '|' (or the end).

    Null when the expression has no '|'.
    """
    s = _col(var_source)
    return F.when(F.instr(s, "|") > 0, F.get(F.split(s, "[|]", -1), 1))


def source_table(var_source: Column | str) -> Column:
    """Table named by a source expression: the segment's first entry, up to
    its first '.'.  'c|t.a;u.b' gives 't', 'c|.a' gives '', 't.a' gives null."""
    seg = source_segment(var_source)
    return F.substring_index(F.substring_index(seg, ";", 1), ".", 1)


def source_keys(var_source: Column | str) -> Column:
    """Ordered key column names of a source expression, repeats kept.

    Every ';'-separated entry of the segment gives its second dotted part;
    an entry without a '.' gives a null element, which marks a malformed
    definition.  'c|t.a;t.' gives [a, ''] and 'c|t.a;' gives [a, null].
    """
    seg = source_segment(var_source)
    return F.when(
        seg.isNotNull(),
        F.transform(F.split(seg, ";", -1), lambda e: _second_dotted_part(e)),
    )


def placeholders(var_structure: Column | str) -> Column:
    """Text of each %%...%% placeholder, pairing markers from the left.

    A lazy match consumes both markers of a pair, so an odd last marker is
    left unmatched and ignored, and placeholders may span lines.
    """
    return F.regexp_extract_all(_col(var_structure), F.lit("(?s)%%(.*?)%%"), 1)


def template_columns(
    var_structure: Column | str, skip_prefixes: Iterable[str] = DEFAULT_SKIP_PREFIXES
) -> Column:
    """Distinct content columns used by a template's placeholders, sorted.

    Placeholders whose prefix (text before the first '.') is one of
    ``skip_prefixes`` are skipped; the comparison is case-sensitive.  A
    placeholder without a '.' gives a null element, sorted last.
    """
    skip = [F.lit(p) for p in skip_prefixes]

    def kept(p: Column) -> Column:
        prefix = F.substring_index(p, ".", 1)
        return ~prefix.isin(*skip) if skip else F.lit(True)

    names = F.transform(F.filter(placeholders(var_structure), kept), _second_dotted_part)
    return F.array_sort(F.array_distinct(names))


def filled_template(
    var_structure: Column | str, values: Column, skip_prefixes: Iterable[str] = DEFAULT_SKIP_PREFIXES
) -> Column:
    """A template with its content placeholders replaced by ``values``.

    ``values`` maps lower-case column names to text; a column that is missing
    or null gives empty text.  Placeholders with a skipped prefix and an odd
    last marker stay as they are.  The template is cut at its markers once, so
    markers within inserted text mean nothing.
    """
    skip = [F.lit(p) for p in skip_prefixes]
    parts = F.split(_col(var_structure), "%%", -1)
    last = F.size(parts) - 1

    def fill(part: Column, i: Column) -> Column:
        skipped = F.substring_index(part, ".", 1).isin(*skip) if skip else F.lit(False)
        return (
            F.when(i % 2 == 0, part)
            .when(i == last, F.concat(F.lit("%%"), part))
            .when(skipped, F.concat(F.lit("%%"), part, F.lit("%%")))
            .otherwise(F.coalesce(values[F.lower(_second_dotted_part(part))], F.lit("")))
        )

    return F.array_join(F.transform(parts, fill), "")


def has_null_element(arr: Column) -> Column:
    """True when the array holds a null element; null for a null array."""
    return F.exists(arr, lambda e: e.isNull())
