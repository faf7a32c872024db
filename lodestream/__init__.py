"""lodestream: change data capture and stream enrichment on Apache Spark.

The library turns keyed-table writes into change feeds, converts JSON and
Protobuf topics to and from typed columns, joins each event to the lookup row
that was current when the event arrived, and routes the results to enriched and
dead-letter outputs. Batch jobs are DataFrame compositions; live jobs use
Structured Streaming with the same stateless operators.
"""

__version__ = "0.1.0"
