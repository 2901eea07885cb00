"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped to every task as a broadcast, in bytes of its
# rows as text, and in rows where only a bound on these is known.  A larger
# one is joined with a shuffle instead.
BROADCAST_BYTE_LIMIT = 64 << 20
BROADCAST_ROW_LIMIT = 500_000
# Largest lookup inlined into the plan as a literal map (searched per row, so
# kept to a few dozen entries).
INLINE_ROW_LIMIT = 64
# Lookups of proven size up to this are handled by one task.
FEW_ROWS = 20_000


def row_bound(table: DataFrame) -> int | None:
    """The most rows that the table can have, where its plan proves one (rows held in the plan, or a limit)."""
    bound = table._jdf.queryExecution().optimizedPlan().maxRows()
    return int(bound.get()) if bound.isDefined() else None


def lookup_side(table: DataFrame, known_bound: int | None = None) -> DataFrame:
    """Mark a lookup table for broadcast once its size is proven small.

    ``known_bound`` is a bound on the rows that holds by construction (for
    example a ``limit``), which the table's plan may know too; without it the
    table's bytes are summed, anew for every call, since the table may have been
    rewritten.  Above the limit the table is returned unmarked and Spark plans a
    shuffle join (or a broadcast, if its own estimate says so).
    """
    known_bound = row_bound(table) if known_bound is None else known_bound
    if known_bound is not None:
        return F.broadcast(table) if known_bound <= BROADCAST_ROW_LIMIT else table
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTE_LIMIT else table


def distinct_lookup(table: DataFrame, *columns: str) -> DataFrame:
    """The lookup's rows on ``columns`` read as a set (repeated rows count once).

    A few rows are compared in one task, which saves a shuffle.
    """
    few = (row_bound(table) or BROADCAST_ROW_LIMIT) <= FEW_ROWS
    return (table.coalesce(1) if few else table).select(*columns).distinct()


def inline_map(table: DataFrame, key: str, value: str, limit: int = INLINE_ROW_LIMIT) -> Column | None:
    """A literal map ``key -> value`` of a tiny two-column lookup, or None if it is not tiny.

    Looking a key up in a literal is a projection inside generated code: no
    join, no broadcast exchange.  Repeated rows count once.  A key with two
    different values is an error, since either choice would be a guess.
    """
    pairs_of = table.select(key, value).where(F.col(key).isNotNull())
    if row_bound(pairs_of) is None:
        pairs_of = pairs_of.distinct().limit(limit + 1)
    rows = sorted({tuple(r) for r in pairs_of.collect()}, key=repr)
    if len(rows) > limit:
        return None
    doubled = sorted({a[0] for a, b in zip(rows, rows[1:]) if a[0] == b[0]})
    if doubled:
        raise ValueError(f"{key} {doubled[0]!r} has more than one {value}")
    if not rows:
        kt = table.schema[key].dataType.simpleString()
        vt = table.schema[value].dataType.simpleString()
        return F.create_map().cast(f"map<{kt},{vt}>")
    pairs = []
    for k, v in rows:
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)
