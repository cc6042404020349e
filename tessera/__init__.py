"""tessera: composable PySpark DataFrame operators and the analyses built from them.

Subpackages:

* ``tessera.sources``   -- readers, writers, catalog tables and views
* ``tessera.functions`` -- Column-level helpers (lenient casts, parsing, hashing, tokenising)
* ``tessera.operators`` -- relational building blocks (joins, aggregates, ranking, sets)
* ``tessera.plans``     -- the domain analyses (access logs, census, sales, calls, text, ...)
* ``tessera.streaming`` -- Structured Streaming word counts

Every operator takes DataFrames and parameters and returns a lazy DataFrame; nothing is
collected to the driver.  Jobs that must persist results write into the shared folder named
by the session's ``spark.checkpoint.dir`` (see :mod:`tessera.session`).
"""

__version__ = "0.1.0"
