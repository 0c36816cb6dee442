"""reelrank: content-based movie recommendation as Spark DataFrame jobs.

The package cleans a movie catalog and a rating log, builds weighted item
features from measures, genres, people and text vectors, derives taste
profiles, ranks movies for users, groups and pairs of people, and evaluates
the result with cross-validated precision, precision at N and novelty.

Layout:
  sources/    declared schemas, readers, JSON payload parsing, writers
  functions/  column expressions and small helpers (hashing, quantiles, text)
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      whole jobs of (spark, tables_dir) composed from operators
  streaming/  the restartable rating ingest as a Structured Streaming job
"""

__version__ = "0.1.0"
