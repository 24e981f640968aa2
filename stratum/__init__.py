"""stratum: semi-structured loading, flattening and change-data processing on Spark.

Every job is a DataFrame transformation: Spark plans, shuffles and runs the work,
and nothing but small control metadata ever reaches the Python driver.
"""

__version__ = "0.1.0"
