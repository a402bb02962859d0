"""fleetlake: game-telemetry analytics on Spark.

Six raw event logs of a naval multiplayer game (session starts, logins,
battles, in-app purchases, ship transactions and registrations) are landed in
a raw layer, projected into a cleaned layer, renamed into a star schema and
summarised as KPIs. Every operator is a plain function over DataFrames built
from Spark's own expressions, so Catalyst plans it and the executors run it.

Subpackages:

* ``sources``   declared schemas, log readers and table publishing
* ``functions`` column expressions shared by every query (dates, keys, ratios)
* ``operators`` reusable relational building blocks (de-duplication, the
                session fact, fan-out factors, sessionisation, components)
* ``plans``     the queries themselves: KPIs, layers, quality and analytics
* ``streaming`` Structured Streaming jobs over the same logs
"""

DEFAULT_AS_OF = "2026-03-02"
