"""vigil: security and card-fraud analytics on Spark.

Detection turns landed message-topic records (system logs and card records)
into one alert schema using an ordered list of attack signatures; reports,
lookups, correlation and data-quality jobs then run over the alert table.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
native column expressions, so the same code serves batch backfills and
checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"
