"""Damage amounts with magnitude codes.

Each damage column comes with a code that scales it ('K' thousands, 'M'
millions, a digit ten, '' zero and so on).  The code table lists, per damage
kind, the code as typed, its position in level order and its multiplier.
Matching is exact and case-sensitive; the blank code is a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.numbers import exact_amount
from squall.functions.text import level_order_key
from squall.operators.common import inline_map, lookup_side

# The damage kinds and the raw (amount, code) columns they come from.
DAMAGE_COLUMNS = {"property": ("propdmg", "propdmgexp"), "crop": ("cropdmg", "cropdmgexp")}


def code_table(codes: DataFrame, damage: str, as_set: bool = True) -> DataFrame:
    """``code, multiplier`` of one damage kind; repeated rows are copies and,
    with ``as_set``, count once."""
    table = codes.where(F.col("damage") == damage).select("code", "multiplier")
    return table.distinct() if as_set else table


def _codes_long(events: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """(damage, code) per raw row and damage kind, with a pre-aggregated count.

    The rows are counted per code before the two kinds are stacked, so the
    stack holds only distinct codes.
    """
    parts = [
        events.groupBy(F.col(code).alias("code"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(kind).alias("damage"), "code", "n_rows")
        for kind, (_, code) in columns.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_levels(events: DataFrame, columns: dict[str, tuple[str, str]] = DAMAGE_COLUMNS) -> DataFrame:
    """Distinct non-null codes per damage kind with their row counts."""
    return _codes_long(events, columns).where(F.col("code").isNotNull())


def sort_collated(levels: DataFrame) -> DataFrame:
    """Number each kind's distinct codes 1, 2, ... in level order.

    The window runs over the distinct codes of a kind, a few dozen values.
    """
    w = Window.partitionBy("damage").orderBy(level_order_key("code"), F.col("code"))
    return levels.select("damage", "code", F.row_number().over(w).alias("position"))


class LevelCountMismatch(ValueError):
    """The raw codes and the listed multipliers differ in number."""


def assign_by_level_order(events: DataFrame, codes: DataFrame,
                          columns: dict[str, tuple[str, str]] = DAMAGE_COLUMNS) -> DataFrame:
    """Give the i-th raw code in level order the i-th listed multiplier.

    This reproduces positional assignment, which is only meaningful when the
    raw codes are exactly the listed ones; on any difference in number the job
    fails naming the damage kind rather than guess a pairing.
    """
    positions = sort_collated(distinct_levels(events, columns))
    listed = codes.select("damage", F.col("level_position").alias("position"), "multiplier").distinct()
    raw_n = {r["damage"]: r["n"] for r in positions.groupBy("damage").agg(F.count(F.lit(1)).alias("n")).collect()}
    list_n = {r["damage"]: r["n"] for r in listed.groupBy("damage").agg(F.count(F.lit(1)).alias("n")).collect()}
    for kind in columns:
        if raw_n.get(kind, 0) != list_n.get(kind, 0):
            raise LevelCountMismatch(
                f"{kind} damage: {raw_n.get(kind, 0)} distinct raw codes but "
                f"{list_n.get(kind, 0)} listed multipliers"
            )
    return positions.join(lookup_side(listed), ["damage", "position"], "inner").select(
        "damage", "code", F.col("position").cast("int"), F.col("multiplier").cast("bigint")
    )


def multiplier_of(codes: DataFrame, damage: str, code: str):
    """Column expression for the multiplier of ``code`` (null when unlisted), or None
    when the kind has too many codes to inline."""
    table = inline_map(code_table(codes, damage, as_set=False), "code", "multiplier")
    if table is None:
        return None
    return F.when(F.col(code).isNotNull(), F.try_element_at(table, F.col(code)))


def attach_multiplier(events: DataFrame, codes: DataFrame, damage: str,
                      amount: str, code: str, how: str = "inner") -> DataFrame:
    """Add ``multiplier`` for the row's code of one damage kind.

    ``how='inner'`` drops rows whose code is null or unlisted; ``'left'``
    keeps them with a null multiplier.  A code list of a few dozen entries is
    inlined as a literal map (a projection, no join); a longer one is joined
    as a broadcast lookup.
    """
    inline = multiplier_of(codes, damage, code)
    if inline is not None:
        out = events.withColumn("multiplier", inline)
        return out.where(F.col("multiplier").isNotNull()) if how == "inner" else out
    table = lookup_side(code_table(codes, damage).withColumnRenamed("code", "_code"))
    return events.join(table, events[code] == table["_code"], how).drop("_code")


def decode_magnitude(events: DataFrame, codes: DataFrame, damage: str, amount: str,
                     code: str, out: str, on_unknown: str = "drop") -> DataFrame:
    """Replace ``amount`` and ``code`` by ``out``, the exact dollars.

    ``on_unknown``: ``'drop'`` leaves out rows whose code is null or unlisted,
    ``'null'`` keeps them with null dollars, ``'error'`` fails the job on the
    first such row.
    """
    how = "inner" if on_unknown == "drop" else "left"
    joined = attach_multiplier(events, codes, damage, amount, code, how)
    dollars = exact_amount(amount, "multiplier")
    if on_unknown == "error":
        dollars = F.when(
            F.col("multiplier").isNull(),
            F.raise_error(F.concat(F.lit(f"unlisted {damage} code: "), F.coalesce(F.col(code), F.lit("null")))),
        ).otherwise(dollars)
    return joined.withColumn(out, dollars).drop(amount, code, "multiplier")


def code_impact(events: DataFrame, codes: DataFrame,
                columns: dict[str, tuple[str, str]] = DAMAGE_COLUMNS) -> DataFrame:
    """Rows and dollars per (damage, code), null codes forming one group.

    Dollars are summed over rows with an amount, for listed codes only; they
    are null for unlisted codes and for groups without any amount.
    """
    parts = []
    for kind, (amount, code) in columns.items():
        known = attach_multiplier(events.select(amount, code), codes, kind, amount, code, "left")
        parts.append(
            known.groupBy(F.col(code).alias("code"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(exact_amount(amount, "multiplier")).cast("double").alias("dollars"))
            .select(F.lit(kind).alias("damage"), "code", "n_rows", "dollars")
        )
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
