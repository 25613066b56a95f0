"""Ready-to-run jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the stored
documents (``shipment_docs.parquet``), incoming batches, the archive, landed
JSON lines and the range metadata (``tablets.parquet``).  Jobs that produce
tables write them under a fresh folder in the session's shared checkpoint
location and return the result read back, so the work they do grows with the
input tables.
"""
