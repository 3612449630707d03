"""End-to-end jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, runs on the whole tables, writes
what it delivers under a fresh folder in the shared checkpoint root, and
returns a DataFrame of its result for inspection.
"""
