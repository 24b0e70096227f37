"""One spelling for names that are stored in several: letter case and stray spaces.

Reports group by names such as city or brand exactly as stored, so ``Oslo``, ``oslo`` and
``Oslo `` become three groups. Here the most frequent spelling of a name becomes its
standard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(value: Column) -> Column:
    """The text without Unicode white space at either end."""
    return F.regexp_replace(value, _OUTER_SPACE, "")


def spelling_table(sources: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """The standard spelling of every value stored in the given columns.

    Values of one column belong together if they are equal once trimmed and in lower
    case. Their standard is the trimmed spelling on most rows, and of equally frequent ones
    the first in code-point order. Columns: column_name, stored_value, standard_value and
    row_count. NULL has no row; an empty text is a value.

    Each table is read once. Rows are counted per stored value before anything else, so
    the later steps see one row per value however often it occurs.
    """
    cells = [
        df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("stored_value")) for name in names
        ])).alias("cell")).select("cell.*")
        for df, names in sources
    ]
    stored = (
        reduce(DataFrame.unionByName, cells).where("stored_value is not null")
        .groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("_spelling", trimmed(F.col("stored_value")))
        .withColumn("_name", F.lower("_spelling"))
    )
    standard = (
        stored.groupBy("column_name", "_name", "_spelling").agg(F.sum("row_count").alias("_rows"))
        .groupBy("column_name", "_name").agg(F.min(F.struct(-F.col("_rows"), "_spelling")).alias("_best"))
    )
    return stored.join(standard, ["column_name", "_name"]).select(
        "column_name", "stored_value", F.col("_best._spelling").alias("standard_value"), "row_count"
    )


def with_standard_spelling(df: DataFrame, names: list[str], spellings: DataFrame) -> DataFrame:
    """``df`` with the values of some columns replaced by their standard; NULL and all else stay."""
    out = df
    for name in names:
        of_column = spellings.where(F.col("column_name") == name).select(
            F.col("stored_value").alias(name), F.col("standard_value").alias("_standard")
        )
        out = out.join(of_column, name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return out.select(*df.columns)
