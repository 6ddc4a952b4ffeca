"""A profile of every column of a table whose types are not known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+$"
DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def profile_columns(texts: DataFrame) -> DataFrame:
    """Type, completeness and spread of each column of ``texts``, all read as text.

    An empty value is a missing one.  A column is of type integer if every value
    is a whole number of 64 bits, else double if every value is a plain decimal
    number, else string; so is a column without values.  Values are different if
    they are as that type.

    Columns are turned into rows and counted by value in every task before the
    shuffle, so one job profiles any number of columns, and a value that fills a
    column is one row.
    """
    columns = texts.sparkSession.createDataFrame(list(enumerate(texts.columns, 1)), "position int, col_name string")
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(texts.columns, 1)]))
    values = texts.select(cells.alias("cell")).select("cell.*").where("value != ''").groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))

    whole = F.when(F.col("value").rlike(INTEGER), F.col("value").try_cast("bigint"))
    number = F.when(F.col("value").rlike(DOUBLE), F.col("value").try_cast("double"))
    values = values.withColumns({"whole": whole, "number": number})
    types = values.groupBy("position").agg(
        F.when(F.bool_and(F.col("whole").isNotNull()), "integer").when(F.bool_and(F.col("number").isNotNull()), "double").otherwise("string")
        .alias("inferred_type"),
        (F.sum(F.col("n") * F.col("number")) / F.sum("n")).alias("centre"),
    )
    # One row for each column, so every task can have them.
    typed = values.join(F.broadcast(types), "position")
    same = F.when(F.col("inferred_type") == "integer", F.col("whole").cast("string")).when(
        F.col("inferred_type") == "double", (F.col("number") + 0.0).cast("string")
    ).otherwise(F.col("value"))
    numeric = F.when(F.col("inferred_type") != "string", F.col("number"))
    different = typed.groupBy("position", "inferred_type", "centre", same.alias("same")).agg(F.sum("n").alias("n"), F.first(numeric).alias("x"))
    n = F.sum(F.when(F.col("x").isNotNull(), F.col("n")))
    spread = F.sqrt(F.sum(F.col("n") * (F.col("x") - F.col("centre")) ** 2) / F.nullif(n - 1, F.lit(0)))
    profiles = different.groupBy("position", "inferred_type").agg(
        F.sum("n").alias("n_present"), F.count(F.lit(1)).alias("n_distinct"),
        (F.sum(F.col("n") * F.col("x")) / n).alias("mean"), spread.alias("std"), F.min("x").alias("min"), F.max("x").alias("max"),
    )
    zero = F.lit(0).cast("bigint")
    return columns.join(profiles, "position", "left").select(
        "position", "col_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        F.coalesce("n_present", zero).alias("n_present"), F.coalesce("n_distinct", zero).alias("n_distinct"), "mean", "std", "min", "max",
    )
