"""Data-quality checks on the raw feed and the clean table.

These back the cleaning choices with numbers: how many rows each problem
touches, which rows cannot be cleaned and why, which records were delivered
twice.  Each check is a single aggregate pass (one shuffle at most).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.numbers import INT_MAX, INT_MIN
from squall.operators.common import distinct_lookup, lookup_side
from squall.operators.magnitudes import DAMAGE_COLUMNS, code_table, multiplier_of


def with_code_flags(raw: DataFrame, codes: DataFrame,
                    columns: dict[str, tuple[str, str]] = DAMAGE_COLUMNS) -> DataFrame:
    """Add ``_listed_<kind>``: whether the row's code is listed for that kind."""
    out = raw
    for kind, (_, code) in columns.items():
        inline = multiplier_of(codes, kind, code)
        if inline is not None:
            out = out.withColumn(f"_listed_{kind}", inline.isNotNull())
            continue
        table = lookup_side(
            code_table(codes, kind).select(F.col("code").alias(f"_c_{kind}"), F.lit(True).alias(f"_listed_{kind}"))
        )
        out = out.join(table, out[code] == table[f"_c_{kind}"], "left").drop(f"_c_{kind}")
        out = out.withColumn(f"_listed_{kind}", F.coalesce(F.col(f"_listed_{kind}"), F.lit(False)))
    return out


def quarantine_reasons(date_ok: Column, prop_listed: Column, crop_listed: Column) -> Column:
    """The reasons a raw row cannot be cleaned, in a fixed order, no repeats."""
    reasons = F.array(
        F.when(~date_ok, F.lit("bad_date")),
        F.when(~prop_listed, F.lit("bad_prop_code")),
        F.when(~crop_listed, F.lit("bad_crop_code")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def quarantine(raw_dated: DataFrame, codes: DataFrame, date: str = "event_date",
               keep: Sequence[str] = ("refnum", "bgn_date", "evtype", "propdmgexp", "cropdmgexp")) -> DataFrame:
    """Raw rows with at least one reason, and the reasons."""
    flagged = with_code_flags(raw_dated, codes)
    reasons = quarantine_reasons(F.col(date).isNotNull(), F.col("_listed_property"), F.col("_listed_crop"))
    return (
        flagged.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select(*keep, "reasons")
    )


def _is_fraction(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.floor(c))


def _out_of_int(c: Column) -> Column:
    return c.isNotNull() & ~((c > F.lit(float(INT_MIN) - 1.0)) & (c < F.lit(float(INT_MAX) + 1.0)))


def validation_counts(raw_dated: DataFrame, codes: DataFrame, label_map: DataFrame,
                      copy_key: Sequence[str] = ("refnum",), date: str = "event_date",
                      label: str = "evtype") -> DataFrame:
    """One row per check with the number of raw rows failing it.

    ``copy_key`` identifies identical rows; in the storm feed rows with the
    same record number are copies, so the record number is enough and the
    long text columns never enter the shuffle.  The key is nearly unique, so
    repeats are counted on their own, where only the key is shuffled; all other checks
    are sums over the whole table, of which each task sends one row.
    """
    labels = lookup_side(distinct_lookup(label_map, label).withColumn("_mapped", F.lit(True)))
    flagged = with_code_flags(raw_dated, codes).join(labels, label, "left")
    f, i = F.col("fatalities"), F.col("injuries")
    tests = {
        "rows": F.lit(True),
        "bad_date": F.col(date).isNull(),
        "bad_prop_code": ~F.col("_listed_property"),
        "bad_crop_code": ~F.col("_listed_crop"),
        "null_fatalities": f.isNull(),
        "null_injuries": i.isNull(),
        "fractional_count": _is_fraction(f) | _is_fraction(i),
        "count_out_of_range": _out_of_int(f) | _out_of_int(i),
        "null_propdmg": F.col("propdmg").isNull(),
        "null_cropdmg": F.col("cropdmg").isNull(),
        "unmapped_label": F.col("_mapped").isNull(),
    }
    totals = flagged.agg(*[F.count_if(t).alias(name) for name, t in tests.items()])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("n_rows")) for c in tests]))
    repeated = _repeats(raw_dated, copy_key).agg(F.coalesce(F.sum("_repeats"), F.lit(0)).alias("n_rows"))
    return totals.select(stack.alias("_c")).select("_c.check", "_c.n_rows").unionByName(
        repeated.select(F.lit("repeated_row").alias("check"), "n_rows"))


def _repeats(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per distinct key, ``_repeats``: its rows beyond the first."""
    return rows.groupBy(*key).agg((F.count(F.lit(1)) - 1).alias("_repeats"))


def repeated_records(raw: DataFrame, copy_key: Sequence[str] = ("refnum",),
                     carry: Sequence[str] = ("source_file",)) -> DataFrame:
    """Groups of identical rows that occur more than once, with ``n_copies``.

    The fact table is not changed; this only reports.  Copy groups are small,
    so the shuffle on the key is even however skewed other columns are.
    """
    return (
        raw.groupBy(*copy_key)
        .agg(*[F.min(c).alias(c) for c in carry], F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def load_audit(raw_dated: DataFrame, codes: DataFrame, file_col: str = "source_file",
               copy_key: Sequence[str] = ("refnum",), date: str = "event_date",
               loaded: str = "loaded_at") -> DataFrame:
    """Per delivery file: rows, quarantined rows, repeated rows, date and load ranges.

    Partial aggregation absorbs a file holding most of the rows.  Repeats are
    counted apart, so that only the file's name and the copy key are shuffled row by row.
    """
    flagged = with_code_flags(raw_dated, codes)
    bad = F.col(date).isNull() | ~F.col("_listed_property") | ~F.col("_listed_crop")
    per_file = flagged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad).alias("n_quarantined"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        F.min(loaded).alias("first_loaded"),
        F.max(loaded).alias("last_loaded"),
    )
    repeated = (_repeats(raw_dated, [file_col, *copy_key]).groupBy(F.col(file_col).alias("_file"))
                .agg(F.sum("_repeats").alias("n_repeated")))
    return per_file.join(repeated, F.col(file_col).eqNullSafe(F.col("_file"))).select(
        file_col, "n_rows", "n_quarantined", "n_repeated", "min_date", "max_date", "first_loaded", "last_loaded")


def share_of(df: DataFrame, predicate: Column, group: Sequence[str] = ()) -> DataFrame:
    """``n_rows``, ``n_unmapped`` (rows meeting ``predicate``) and their ratio."""
    agg = [F.count(F.lit(1)).alias("n_rows"), F.count_if(predicate).alias("n_unmapped")]
    out = df.groupBy(*group).agg(*agg) if group else df.agg(*agg)
    return out.withColumn("share", F.try_divide(F.col("n_unmapped").cast("double"), F.col("n_rows").cast("double")))


def measure_ratio(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``sum(a) / sum(b)`` for each named pair, nulls skipped, null when sum(b) is 0."""
    sums = df.agg(*[F.sum(c).alias(f"_s_{c}") for a, b in pairs.values() for c in (a, b)])
    return sums.select(
        *[
            F.when(F.col(f"_s_{b}") != 0, F.col(f"_s_{a}").cast("double") / F.col(f"_s_{b}").cast("double")).alias(name)
            for name, (a, b) in pairs.items()
        ]
    )
