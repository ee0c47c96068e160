"""Car reservation processing on Apache Spark.

The package evaluates a feed of reserve and cancel requests against a changing car catalog, in batch
or streaming mode, publishes the accepted changes and the rejections, and reports on both.
"""

__version__ = "0.2.0"
