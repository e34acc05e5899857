"""quarry: warehouse marts, flight and taxi reports, trip ingest, streams and
model pipelines, written as Spark DataFrame jobs.

Subpackages:

- ``sources``: reading tables, typed text, catalog tables and writing results.
- ``functions``: column expressions (parsing, dates, rounding, safe statistics).
- ``operators``: reusable relational building blocks (checked broadcast joins,
  top-k, exact grouped median).
- ``plans``: the jobs themselves (marts, flights, trips, models).
- ``streaming``: Structured Streaming jobs over the taxi topic and trip files.
"""

__version__ = "0.1.0"
