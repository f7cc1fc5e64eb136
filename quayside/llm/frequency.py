"""Pick the most frequent entries of a table of counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` rows of ``counts``: all whose ``n`` reaches a certain count.

    Rows that tie with the first row too many stay out, so the choice is the same in
    every run. The limit bounds what comes to the driver.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows"))
    upto = sizes.withColumn("upto", F.sum("rows").over(Window.orderBy(F.desc("n"))))
    least = upto.where(F.col("upto") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= F.lit(least)).toPandas()
