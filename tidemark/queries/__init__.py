"""Ready-made queries: functions of a session and a data folder that run a job with the standard settings.

Those that store something do so in a scratch workspace. Where SQL can state a query's result or a part of it, that
statement stands beside it as a constant, in DuckDB's dialect; the tests compare the two.
"""

TOPICS = (
    "ingest",
    "refresh",
    "rankings",
    "baskets",
    "anomalies",
    "growth",
    "correlation",
    "models",
    "forecasts",
    "monitoring",
    "logs",
    "streams",
)
