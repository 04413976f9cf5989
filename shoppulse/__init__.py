"""shoppulse: real-time shop metrics on Spark.

The package turns landed app start-up messages, new-order messages and the
shop database's change log into daily active devices (DAU), new devices and
gross merchandise value (GMV), by day and by first-seen hour, and builds the
sale-detail table behind the sales search page.

Layout:

- ``sources``   readers for landed topics, the change log and dimension tables
- ``functions`` column expressions (JSON field access, time parts)
- ``operators`` DataFrame -> DataFrame building blocks (parse, dedup, metrics,
                reports, change-log routing, sale detail)
- ``sinks``     table writers that stay correct when a batch is written twice
- ``streaming`` Structured Streaming jobs built from the operators
- ``plans``     whole jobs and reports over a data folder, one function each
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
