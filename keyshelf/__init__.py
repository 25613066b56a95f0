"""keyshelf: move and reshape tables of keyed, nested documents with Spark.

A table is a Parquet directory laid out in key ranges (``range_id=N``
sub-folders, each sorted by the string key ``_id``) plus a small
``_layout.json`` holding the schema and the split points.  Everything here is
built from Spark DataFrame functions so that Catalyst plans the work.
"""

__version__ = "0.1.0"
