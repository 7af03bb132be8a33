"""End-to-end jobs over a table folder.

Every job here takes ``(spark, root)``, where ``root`` holds one Parquet
dataset per table (see ``rollcall.sources.tables``), and returns a lazy
DataFrame, or writes its outputs and returns them read back.
"""

# "Now" of the stored crawl snapshot: 2023-12-15 00:00:00 UTC. Jobs that classify
# activity take it as ``as_of`` so repeated runs agree with each other.
SNAPSHOT_AS_OF = 1_702_598_400
