"""Landed snapshot tables whose column names drift from pull to pull.

Portals rename columns between releases, so a landed table keeps every name
it has ever seen and leaves the ones a snapshot did not carry NULL. A logical
field is read, per snapshot date, from the first alias that the date carries
(has at least one non-NULL value). Values are never mixed across aliases
within one date, so a NULL in the chosen column stays NULL.

The per-date choice is computed with one column-pruned aggregation and joined
back; it has one row per snapshot date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DATE = "snapshot_date"
ORDINAL = "row_ordinal"
RECORD_KEY = (DATE, ORDINAL)
LANDED_AT = "landed_at"


class SchemaDrift(RuntimeError):
    """A snapshot lacks every known name of a column the build depends on."""


# Names of the columns that a record's snapshot carries, where files tell them.
CARRIED = "_carried_columns"


@dataclass(frozen=True)
class Field:
    """A logical field and the column names it has been published under.

    ``aliases`` are in priority order. ``required`` fields fail the job when a
    date carries none of them; otherwise ``fallback`` (an expression over the
    record, as SQL text) or NULL is used.
    """

    name: str
    aliases: tuple[str, ...]
    required: bool = False
    fallback: str | None = None


def _choice(name: str) -> str:
    return f"_alias_{name}"


def alias_choices(records: DataFrame, fields: tuple[Field, ...], date_col: str = DATE) -> DataFrame:
    """One row per date with the chosen source column name of each field.

    A date carries the columns that its files list, or else those with a value.
    """
    present = {a for f in fields for a in f.aliases if a in records.columns}
    for f in fields:
        if f.required and not any(a in present for a in f.aliases):
            raise SchemaDrift(
                f"no column for required field '{f.name}' (tried {', '.join(f.aliases)}); "
                f"columns seen: {sorted(records.columns)[:15]}"
            )
    listed = CARRIED in records.columns
    carries = lambda a: F.array_contains(CARRIED, a) if listed else F.col(a).isNotNull()
    carried = records.groupBy(date_col).agg(*[F.max(carries(a)).alias(f"_has_{a}") for a in sorted(present)])
    picks = []
    for f in fields:
        options = [F.when(F.col(f"_has_{a}"), F.lit(a)) for a in f.aliases if a in present]
        pick = F.coalesce(*options) if options else F.lit(None).cast("string")
        picks.append(pick.alias(_choice(f.name)))
    return carried.select(date_col, *picks)


def resolve_aliases(records: DataFrame, fields: tuple[Field, ...], table_name: str) -> DataFrame:
    """Long report: (table_name, snapshot_date, field, chosen_column)."""
    wide = alias_choices(records, fields)
    long = wide.unpivot(
        [DATE], [F.col(_choice(f.name)).alias(f.name) for f in fields], "field", "chosen_column"
    )
    return long.select(F.lit(table_name).alias("table_name"), DATE, "field", "chosen_column")


def conform(
    records: DataFrame,
    fields: tuple[Field, ...],
    keep: tuple[str, ...] = RECORD_KEY,
    table_name: str = "table",
    dedupe: bool = True,
) -> DataFrame:
    """Project ``keep`` plus one column per field, read from the date's alias.

    With ``dedupe`` the result has one row per record (see
    ``distinct_records``). Fields are read before that, so that only their
    values are shuffled and not every alias. Alias choices come from the landed
    rows themselves: a cheap column-pruned aggregation with a row for each
    date. A required field whose alias is missing on some date raises a
    schema-drift error when the plan runs. Records read from files have their
    place in them as ordinal and never repeat.
    """
    choices = alias_choices(records, fields)
    dedupe = dedupe and CARRIED not in records.columns
    joined = records.join(F.broadcast(choices), DATE)
    own = [LANDED_AT] if dedupe and LANDED_AT in records.columns else []
    cols = [
        F.col(k) if k in records.columns else F.lit(None).cast("string").alias(k)
        for k in dict.fromkeys([*(RECORD_KEY if dedupe else ()), *own, *keep])
    ]
    for f in fields:
        chosen = F.col(_choice(f.name))
        options = [a for a in f.aliases if a in records.columns]
        value = F.lit(None).cast("string")
        if options:
            value = F.when(chosen == options[0], F.col(options[0]).cast("string"))
            for a in options[1:]:
                value = value.when(chosen == a, F.col(a).cast("string"))
        if f.required:
            missing = F.raise_error(
                F.concat(
                    F.lit(f"schema drift in {table_name}: no column for '{f.name}' on "),
                    F.col(DATE).cast("string"),
                )
            )
            value = F.when(chosen.isNull(), missing.cast("string")).otherwise(value)
        elif f.fallback is not None:
            value = F.when(chosen.isNull(), F.expr(f.fallback)).otherwise(value)
        cols.append(value.alias(f.name))
    conformed = joined.select(*cols)
    return distinct_records(conformed).select(*keep, *[f.name for f in fields]) if dedupe else conformed


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (snapshot_date, row_ordinal) record: its earliest-landed copy.

    Repeats come from pages landed twice. They normally hold the same values,
    but when they differ the record as first landed wins (ties by content),
    so the choice never depends on row order. As repeats are rare, combining
    rows before the shuffle would only sort them all once more; and the ordinal
    comes first, since a sort by date would mostly compare equal dates.
    """
    rest = [c for c in records.columns if c not in RECORD_KEY]
    if not rest:
        return records.distinct()
    order = ([LANDED_AT] if LANDED_AT in rest else []) + [c for c in rest if c != LANDED_AT]
    key = (ORDINAL, DATE)
    first = records.repartition(*key).groupBy(*key).agg(F.min(F.struct(*order)).alias("_first"))
    return first.select(*RECORD_KEY, *[F.col(f"_first.{c}").alias(c) for c in rest])


def optional_column(df: DataFrame, name: str) -> Column:
    """The column if the table has it, else a typed NULL under that name."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string").alias(name)


class HeaderCollision(ValueError):
    """Two headers of one table become the same snake_case column name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form.

    Two headers that collapse to one name (``A-B`` and ``A B``) fail loudly,
    naming both, instead of one silently shadowing the other.
    """
    from ..functions.text import snake_case_column

    headers = df.sparkSession.range(1).select(F.array(*[snake_case_column(F.lit(c)) for c in df.columns]))
    names = headers.first()[0]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise HeaderCollision(f"headers {seen[name]!r} and {raw!r} both become {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def canonical_key(df: DataFrame, aliases: tuple[str, ...], name: str = "ccn") -> DataFrame:
    """Snake-case the headers, read the key from the first alias present and clean it.

    Adds ``name`` (the cleaned key) and drops rows where it is NULL. For a
    table delivered under one schema; landed histories with per-date drift
    go through ``conform``.
    """
    from ..functions.text import normalize_key

    named = normalize_columns(df)
    column = next((a for a in aliases if a in named.columns), None)
    if column is None:
        raise SchemaDrift(f"no key column (tried {', '.join(aliases)}); columns seen: {sorted(named.columns)[:12]}")
    return named.withColumn(name, normalize_key(F.col(column))).where(F.col(name).isNotNull())
