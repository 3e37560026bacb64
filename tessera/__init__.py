"""tessera: incremental per-user embedding collections on Apache Spark.

The library turns click and save logs into per-user collections of item
embeddings.  It merges the logs, enriches them from the item catalog, skips
the pairs earlier runs already recorded, attaches each item's photo vector,
removes duplicate listings and publishes the result to three state tables
(user vectors, ledger, serving) with per-run metrics.  It also deduplicates
search logs, fetches listing photos and embeds text and images in
distributed batches with a model the caller supplies.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and re-plan it; only sources
and sinks do I/O.
"""

__version__ = "0.1.0"
