"""airshed: air-quality and weather time-series analytics on Spark.

Decode raw provider payloads into typed readings, align pollution with the
nearest weather reading, build calendar, trend, ratio and band features in
batch or with Structured Streaming, keep a feature table, train and evaluate
per-city models, register them, and produce labelled multi-day forecasts.
Everything is expressed with the DataFrame, SQL, MLlib and Structured
Streaming APIs so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
