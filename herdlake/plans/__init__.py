"""Ready-made jobs: ``job(spark, root) -> DataFrame`` over the tables in ``root``."""
