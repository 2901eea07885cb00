"""The records of CSV files, read by many tasks although quoted fields may hold line breaks.

A quote inside a field is written twice, so a line break ends a record exactly
when an even number of quotes stands before it.  The quotes of each slice of the files are
counted first; then every task knows whether its slice begins inside a record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark import RDD
from pyspark.sql import SparkSession

# Bytes as stored; bzip2 packs text to about a sixth.
SLICE_BYTES = 8 << 20

Line = tuple[int, str]


def _odd(line: str) -> int:
    return line.count('"') & 1


def _quotes(lines: Iterable[Line]) -> Iterator[int]:
    yield sum(line.count('"') for _, line in lines) & 1


def _rest_of_record(lines: Iterable[Line]) -> Iterator[tuple[list[str], bool]]:
    """The lines up to the end of a record that began earlier, and whether it ends here."""
    rest = []
    for _, line in lines:
        rest.append(line)
        if _odd(line):
            yield rest, True
            return
    yield rest, False


def csv_records(spark: SparkSession, path: str, slice_bytes: int = SLICE_BYTES) -> RDD[str]:
    """Each record below the header of each file, with its line breaks; a record belongs to the slice in which it begins."""
    sc = spark.sparkContext
    lines = sc.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n", "mapreduce.input.fileinputformat.split.maxsize": str(slice_bytes)})
    quotes = lines.mapPartitions(_quotes).collect() if lines.getNumPartitions() > 1 else []
    inside = [i for i, odd in enumerate(accumulate(quotes, int.__xor__), 1) if odd and i < len(quotes)]
    rests = dict(zip(inside, sc.runJob(lines, _rest_of_record, inside))) if inside else {}

    def records(index: int, found: Iterable[Line]) -> Iterator[str]:
        found = iter(found)
        if index in rests:
            next(_rest_of_record(found))
        held, quoted, header = [], 0, False
        for start, line in found:
            header = start == 0 if not held else header
            held.append(line)
            quoted ^= _odd(line)
            if not quoted:
                if not header:
                    yield "\n".join(held).removesuffix("\r")
                held = []
        ended = not held
        while not ended and (index := index + 1) in rests:
            rest, ended = rests[index]
            held += rest
        if held and not header:
            yield "\n".join(held)

    return lines.mapPartitionsWithIndex(records)
