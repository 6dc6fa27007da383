"""CSV bar files: a header line, then one bar per line, every cell read as text.

Cells are written in quotes, with quotes inside them doubled, so spaces, commas, quotes and
line breaks come back as they were.  Only a null and an empty cell look the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_CELLS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: A file with line breaks in its cells is read by one task, so files are kept to this many lines.
FILE_LINES = 1_000_000


def read_bar_csv(spark: SparkSession, path: str | Sequence[str], breaks_in_cells: bool = True) -> DataFrame:
    """Read CSV files of bars with a header, all columns as strings.

    ``path`` is a file, folder or glob, or a list of these.  Files under one path have their
    columns in one order: every header is checked, so a file in another layout raises an
    error instead of shifting cells.  Paths of a list are matched by column name.  Without
    ``breaks_in_cells``, large files are split over several tasks.
    :func:`barcast.operators.lines.typed_lines` fixes the types.
    """
    if not isinstance(path, str):
        return reduce(DataFrame.unionByName, [read_bar_csv(spark, p, breaks_in_cells) for p in path])
    names = spark.read.csv(path, **_CELLS).columns
    cells = StructType([StructField(name, StringType()) for name in names])
    return spark.read.csv(path, schema=cells, enforceSchema=False, multiLine=breaks_in_cells, **_CELLS)


def write_bar_csv(bars: DataFrame, path: str) -> None:
    """Write bars as CSV files with a header into a new folder ``path``."""
    bars.write.option("maxRecordsPerFile", FILE_LINES).csv(path, quoteAll=True, **_CELLS)
