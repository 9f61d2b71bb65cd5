"""Analytics for large follower graphs, built on Spark DataFrames.

An edge ``(src, dst)`` means that account ``src`` follows account ``dst``. Ids are 64-bit integers.
"""

__version__ = "0.1.0"
