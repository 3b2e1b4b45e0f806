"""herdlake: herd-health ingestion and keyed-document jobs on Spark.

The package turns collar classification files, a shared message log and a
container-alarm document collection into typed, queryable Spark tables, and
applies bulk changes to keyed nested tables.  Every job is a DataFrame plan:

- ``functions``  column expressions (decoding, normalising, date reading)
- ``sources``    table, file, topic and versioned-table readers and writers
- ``operators``  DataFrame -> DataFrame transforms (records, documents,
                 changes, analytics, sketches, learning)
- ``streaming``  Structured Streaming jobs built from the same transforms
- ``plans``      ready-made jobs of the form ``job(spark, root) -> DataFrame``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
