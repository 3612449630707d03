"""kbflow: move, reshape and summarize catalogue records with Spark.

The library reads a knowledge-base catalogue table (from a database in
parallel shards, or from a lake table), turns entries into JSON lines and
search documents, relays message topics and text files, and counts words
and keyed events in time and count windows.  Everything is expressed as
DataFrame transformations so the same code runs on batch tables and on
Structured Streaming inputs.

Layout:

* ``kbflow.schemas``     column lists and field-name maps of the catalogue
* ``kbflow.functions``   column expressions (tokenizers, attribute parsing,
                         JSON rendering, SQL type normalization)
* ``kbflow.operators``   DataFrame -> DataFrame building blocks
* ``kbflow.sources``     readers: lake tables, JDBC shards, topics, files
* ``kbflow.sinks``       writers: text/JSON files, topics, search index
* ``kbflow.streaming``   streaming jobs: relays, running counts, windows
* ``kbflow.plans``       end-to-end jobs: ``pipelines`` over any endpoints,
                         the other modules over a folder of input tables
* ``kbflow.cli``         ``python -m kbflow.cli JOB TABLES_DIR OUTPUT``
"""

__version__ = "0.1.0"
