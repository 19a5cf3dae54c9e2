"""cellstats: mobile-network analytics on Spark DataFrames.

Per-cell activity reports from the location, data-session and voice feeds,
monthly call-quality statistics, cleaned subscriber call histories, complaint
clustering around base stations, table lifecycle jobs (time partitions,
retention, cold archive) and column hygiene jobs.  Every operator is a function
from DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
