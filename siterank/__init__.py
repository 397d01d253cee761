"""siterank: choose restaurant sites from zoning, listing feeds and scores, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   read and write the stored inputs and snapshots,
* ``functions`` column expressions (prices, literal text, geometry, labels),
* ``operators`` relational building blocks (de-duplication, profiles, scores,
  spatial joins, the table cleaner, k-means refinement),
* ``plans``     end-to-end jobs over a folder of input tables,
* ``streaming`` incremental ingestion of the stored feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
