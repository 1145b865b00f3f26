"""quayside: Spark jobs for an e-commerce real-time warehouse.

The library turns raw message topics (behaviour logs, database change logs and
order / payment fact streams) into cleaned detail records, daily visitors,
bounces, windowed visitor statistics, routed change streams, maintained
dimension tables and wide order / payment fact tables.  Every job is a
function from DataFrames to a DataFrame, so the same logic serves batch
backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
