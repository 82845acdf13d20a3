"""tickerlake: a Spark-native market-data lake.

Landed provider responses (price bars, fundamentals payloads, fetch requests)
and fetched web pages are turned into dated bronze snapshots, a cleaned silver
table with per-ticker indicators, and three gold marts that answer the
dashboard's trend, low-volatility, valuation and market-cap questions.

Every transform is a ``DataFrame -> DataFrame`` function (``operators``);
``plans`` wires them to storage as restartable jobs; ``streaming`` keeps the
same tables current from landing streams.
"""

__version__ = "0.1.0"
