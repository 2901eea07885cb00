"""Event labels: frequencies, frequency-rank codebooks and label maps.

Raw labels are free text.  They are mapped to an official taxonomy either by
a curated ``(label, type)`` table or by a
codebook that gives the i-th most frequent label the i-th key.  Either way the
work is done on the distinct labels, never on the fact rows: the fact table
meets the resulting map once, in a broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.dates import parse_mdy_date
from squall.operators.common import distinct_lookup, lookup_side
from squall.operators.prefix import global_row_number

DEFAULT_KEY = 49
DEFAULT_TYPE = "Unmapped"


def label_frequency(events: DataFrame, label: str = "evtype", out: str = "n") -> DataFrame:
    """Rows per distinct label, compared exactly (case and spaces count).

    A hash aggregate with map-side partial counts, so a label holding a large
    share of the rows costs no more than any other.
    """
    return events.groupBy(label).agg(F.count(F.lit(1)).alias(out))


def _tie_order(label: str):
    # Ties on frequency go by the lower-cased label, then by the label itself,
    # both in code-point order ('a' before 'B').
    return [F.lower(F.col(label)).asc(), F.col(label).asc()]


def rank_by_frequency(freq: DataFrame, label: str = "evtype", n: str = "n") -> DataFrame:
    """Add ``rank``: 1 for the most frequent label, dense, no gaps.

    Labels are distinct, so (count descending, tie order) is a total order and
    the rank is the row's place in it.  A single global window would send every
    label to one task, and a window per count would send every label seen once
    to one task; :func:`global_row_number` numbers the rows in a range-
    partitioned sort instead.
    """
    ranked = global_row_number(freq, [F.col(n).desc(), *_tie_order(label)], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def assign_by_frequency_rank(
    events: DataFrame,
    codebook: DataFrame,
    label: str = "evtype",
    default_key: int = DEFAULT_KEY,
) -> DataFrame:
    """Every distinct label with its count, frequency rank and codebook key.

    ``codebook`` has ``rank, type_key``; ranks it does not list get
    ``default_key``.  Counts run over all rows given, so filter afterwards,
    never before, or the ranks change.
    """
    ranked = rank_by_frequency(label_frequency(events, label), label)
    book = lookup_side(codebook.select("rank", "type_key"))
    return (
        ranked.join(book, "rank", "left")
        .select(label, "n", "rank", F.coalesce("type_key", F.lit(default_key)).cast("int").alias("type_key"))
    )


def join_taxonomy(keyed: DataFrame, taxonomy: DataFrame, label: str = "evtype") -> DataFrame:
    """Resolve each label's taxonomy key to the official type name."""
    names = lookup_side(taxonomy.select("type_key", "event_type"))
    return keyed.join(names, "type_key", "inner").select(label, "type_key", "event_type")


def top_label_map(
    events: DataFrame,
    codebook: DataFrame,
    taxonomy: DataFrame,
    label: str = "evtype",
) -> DataFrame:
    """The ``(label, event_type)`` map for the labels the codebook names.

    Only the first ``len(codebook)`` labels by frequency get a key other than
    the default, so only they need a map entry: a distributed top-k picks
    them, and the resulting map has a size known in advance.
    """
    size = codebook.agg(F.max("rank")).first()[0] or 0
    freq = label_frequency(events, label)
    top = freq.orderBy(F.col("n").desc(), *_tie_order(label)).limit(int(size))
    order = Window.orderBy(F.col("n").desc(), *_tie_order(label))
    ranked = top.withColumn("rank", F.row_number().over(order))
    book = lookup_side(codebook.select("rank", "type_key"), known_bound=int(size))
    names = lookup_side(taxonomy.select("type_key", "event_type"))
    return ranked.join(book, "rank").join(names, "type_key").select(label, "event_type")


def default_type_name(taxonomy: DataFrame, default_key: int = DEFAULT_KEY) -> str:
    row = taxonomy.where(F.col("type_key") == default_key).select("event_type").first()
    return row[0] if row else DEFAULT_TYPE


def normalize_labels(
    df: DataFrame,
    mapping: DataFrame,
    label: str = "evtype",
    out: str = "event_type",
    default: str = DEFAULT_TYPE,
    mapping_bound: int | None = None,
) -> DataFrame:
    """Add ``out``: the mapped type of the exact label, else ``default``.

    Keeps every row.  ``mapping`` is a ``(label, out)`` table read as a set.
    """
    m = distinct_lookup(mapping.withColumnRenamed("event_type", "_mapped"), label, "_mapped")
    m = lookup_side(m, known_bound=mapping_bound)
    return (
        df.join(m, label, "left")
        .withColumn(out, F.coalesce(F.col("_mapped"), F.lit(default)))
        .drop("_mapped")
    )


def join_label_map(df: DataFrame, mapping: DataFrame, label: str = "evtype") -> DataFrame:
    """Attach the mapped type by exact label; rows without an entry drop out."""
    m = lookup_side(distinct_lookup(mapping, label, "event_type"))
    return df.join(m, label, "inner")


def label_cardinality(events: DataFrame, taxonomy: DataFrame, label: str = "evtype",
                      default: str = DEFAULT_TYPE) -> DataFrame:
    """Raw rows, distinct raw labels and official types (the default excluded)."""
    counts = events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(label)).alias("n_labels"),
    )
    official = taxonomy.where(F.col("event_type") != default).agg(F.count_distinct("event_type")).first()[0]
    return counts.withColumn("n_official", F.lit(int(official)).cast("bigint"))


def unmapped_labels(events: DataFrame, mapping: DataFrame, label: str = "evtype",
                    date_text: str = "bgn_date") -> DataFrame:
    """Labels the map lacks, with their row count and first and last event date."""
    m = lookup_side(distinct_lookup(mapping, label))
    return (
        events.join(m, label, "left_anti")
        .groupBy(label)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(parse_mdy_date(date_text)).alias("first_date"),
            F.max(parse_mdy_date(date_text)).alias("last_date"),
        )
    )


def label_variants(events_typed: DataFrame, label: str = "evtype", typ: str = "event_type") -> DataFrame:
    """Distinct spellings and rows feeding each type."""
    per_label = events_typed.groupBy(typ, label).agg(F.count(F.lit(1)).alias("_n"))
    return per_label.groupBy(typ).agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("_n").alias("n_rows")
    )
