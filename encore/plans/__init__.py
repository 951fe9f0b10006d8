"""Ready-made jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input tables
(``play_lines.parquet``, ``catalog_rows.parquet``, ``image_files.parquet``,
``text_lines.parquet``) and returns a lazy DataFrame with a fixed schema.
Jobs that keep their results (ingest, model and table writes) also take an
output folder; by default they write under the session's checkpoint folder,
which on a cluster is shared storage.
"""
