"""shoplens: retail analytics on Spark DataFrames.

The library turns an online shop's raw tables (catalog, shoppers, orders,
stored browsing sessions, raw click hits and raw session exports) into
cleaned tables, keyed session stores and business reports. Operators take and
return DataFrames and never trigger an action; jobs under ``shoplens.plans``
and ``shoplens.streaming`` load tables from a folder, run operators and
publish results.
"""

__version__ = "0.1.0"
