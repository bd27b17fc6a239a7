"""replytone: reply-sentiment analytics on Spark.

The package measures how people respond to an account's posts. It ingests
messy scraped CSV archives, validates and deduplicates them, normalises
timestamps and text, links replies to the posts they answer, labels text with
a lexicon or a Spark-trained sentiment model, and reports positive and
negative counts per post. Every step is a DataFrame-to-DataFrame function, so
Catalyst sees one plan from scan to sink.

Layout:

* ``sources``   readers and writers (raw CSV lines, declared-schema CSV,
  partitioned archives, compaction, table folders)
* ``functions`` column expressions (time shifts, text cleaning, labels)
* ``operators`` DataFrame operators (filters, joins, aggregates, windows,
  ordering, sentiment scoring, models)
* ``plans``     end-to-end jobs built from the operators
* ``streaming`` Structured Streaming versions of ingest and counting
* ``jobs``      one function per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
