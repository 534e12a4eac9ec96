"""House-sale price analytics on Apache Spark.

``operators`` and ``functions`` work on any table. ``plans``, ``models`` and ``streaming`` combine
them into jobs on the house tables, and ``sources`` reads and writes those tables.
"""

__version__ = "0.2.0"
