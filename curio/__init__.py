"""curio: Spark-native processing of museum catalogue exports.

The library turns landed catalogue sheets, where one object spans several
rows and only its first row carries the accession number, into one clean
record per object; labels and classifies the records by their type text;
schedules their care; and exports reports and search documents.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
