"""Card-acquirer settlement analytics on Spark.

`sources` reads and writes data, `functions` holds shared column expressions, `operators` holds
DataFrame transformations, and `plans` and `streaming` combine them into jobs over directories.
"""

__version__ = "0.1.0"
