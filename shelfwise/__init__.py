"""shelfwise: book-review warehouse jobs on Apache Spark.

The package turns landed versions of authors, books, reviews and users into
processed warehouse tables, merges new batches into them by key, and builds the
leaderboard marts, recommendations and data-quality reports on top.

Layout:

* ``functions``  column expressions (text cleaning, review date parsing)
* ``operators``  DataFrame -> DataFrame building blocks (latest version,
  upsert, top-k, intersections, histories, quality checks)
* ``sources``    CSV, landing zone, warehouse tables, JDBC
* ``plans``      whole jobs built from the operators, each with a
  ``*_job(spark, source_dir)`` entry point reading the landed tables
* ``streaming``  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
