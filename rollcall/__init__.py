"""rollcall: account analytics for a crawled social-network id space, on Spark.

The package turns raw profile crawls into clean Parquet shards, audits the crawl
for missing ids, classifies every stored account (active, non-active, bot,
deleted, banned) and reports on the result. Everything is expressed as
DataFrame transformations so Catalyst plans the work and it scales with the
cluster.

Layout:

* ``functions``  Column expressions (classifier rules, name and id cleaning).
* ``sources``    Readers and writers: table folders, shards, labels, id lists.
* ``operators``  DataFrame -> DataFrame building blocks (reports, audits,
                 request planning, response decoding, the profile service).
* ``plans``      End-to-end jobs over a table folder.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
