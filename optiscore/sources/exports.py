"""Tables exported by planning tools: spreadsheet sheets saved as CSV and cube
exports.

Planners edit item overrides, manual cut-offs and earlier summaries in
spreadsheets.  Saved as CSV, those sheets carry text-only columns, an index
column named ``Unnamed: 0`` and, when they were exported from the sales cube,
headers of the form ``Table[Column]``.  ``read_planner_table`` turns such a
file into the typed table the jobs expect, so a rescoring run can read a
planner's sheet exactly as it reads the warehouse table of the same name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import REQUIRED_COLUMNS, MissingColumnsError

# A cube export names a column "Table[Column]"; the jobs use the bare name.
_BRACKETED = re.compile(r"^[^\[\]]*\[([^\[\]]+)\]$")
# Spreadsheet tools write their row index as columns named "Unnamed: <n>".
_INDEX_PREFIX = "Unnamed"
_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename ``Table[Column]`` headers to ``Column``; other names stay as they are.

    Two headers that end up with the same name would make every later
    reference ambiguous, so that stops the read.
    """
    names = []
    for name in df.columns:
        m = _BRACKETED.match(name.strip())
        names.append(m.group(1).strip() if m else name.strip())
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns {clashes} appear more than once after renaming")
    return df.toDF(*names)


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop the row-index columns spreadsheet tools add (``Unnamed: 0``, ...)."""
    return df.drop(*[c for c in df.columns if c.startswith(_INDEX_PREFIX)])


def typed_column(name: str, type_name: str):
    """Cast a text column by name; text that is not a valid value becomes null.

    Whole-number columns go through double first, because spreadsheets write
    ``1`` as ``1.0``.
    """
    c = F.col(name)
    if type_name in _INTEGRAL:
        return c.try_cast("double").cast(type_name).alias(name)
    return c.try_cast(type_name).alias(name)


def read_planner_table(spark: SparkSession, path: str, name: str,
                       fmt: str = "csv") -> DataFrame:
    """Read a planner's sheet for table ``name`` and type it like the warehouse table.

    Only the columns the jobs use are kept, in the declared order; a missing
    one stops the read.  ``fmt`` is ``csv`` (header row, any delimiter-free
    export) or any format Spark reads, e.g. ``parquet``.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Spreadsheets double the quotes inside a cell and allow line breaks there.
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    df = drop_index_columns(normalize_column_names(reader.load(path)))
    required = REQUIRED_COLUMNS[name]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"sheet for {name} at {path} lacks columns {missing}")
    return df.select(*[typed_column(c, t) for c, t in required.items()])
