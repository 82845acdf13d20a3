"""As-of joins: what was known at each row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, facts: DataFrame, keys: list[str], at: str, known_at: str, values: list[str], span: str = "month") -> DataFrame:
    """Give every row the latest fact of its ``keys`` that was known by its time ``at``.

    Facts known at the same time go by the largest ``values``, compared in
    order. Rows without an earlier fact stay, with NULLs; a fact without a time
    is never known. Adds ``known_at`` and ``values`` to the rows.

    Rows and facts of one key are ordered within spans of time (``date_trunc``
    units) and not all together, so a key with very many facts is spread over
    tasks. The latest fact of each span is carried into the spans after it; for
    that, ``rows`` is read twice, so pass stored rows if they are costly.
    """
    fact = F.struct(known_at, *values)
    known = facts.where(F.col(known_at).isNotNull()).select(*keys, F.date_trunc(span, known_at).alias("_span"), F.col(known_at).alias("_at"), fact.alias("_fact"))
    dated = rows.withColumns({"_span": F.date_trunc(span, at), "_at": F.col(at)})
    # One row for each key and span: the last fact of the spans before.
    lasts = (known.select(*keys, "_span", "_fact").unionByName(dated.select(*keys, "_span").distinct(), allowMissingColumns=True)
             .groupBy(*keys, "_span").agg(F.max("_fact").alias("_fact")))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, "_span", F.col("_span").alias("_at"), F.max("_fact").over(before).alias("_fact"))
    events = (dated.withColumn("_row", F.lit(1))
              .unionByName(known.unionByName(carried).withColumn("_row", F.lit(0)), allowMissingColumns=True))
    so_far = Window.partitionBy(*keys, "_span").orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_fact", F.max("_fact").over(so_far)).where("_row = 1")
    return found.select(*rows.columns, *[F.col("_fact")[name].alias(name) for name in (known_at, *values)])
