"""farelens: fare-transaction analytics for bus fleets on Apache Spark.

The library reads card-validator events (``c_transacciones``), the route
catalogue and the company hierarchy, and computes service and demand
reports: which buses served which route in each hour, how many buses a route
runs per operating day over the previous year, month and week, how many fare
validations each route took on chosen days, plus data-quality, device and
streaming views of the same feed.

Every job is a composition of DataFrame operations, so Catalyst prunes
columns, pushes time filters into the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
