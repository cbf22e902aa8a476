"""marquee: a Spark-native batch and streaming engine for a film and TV title catalogue.

Staged tables (titles, ratings, alternate titles, people, credits, landed lines and
weekly rating snapshots) are cleaned, joined, profiled and published with the
DataFrame API only, so the same code runs in local mode and on a cluster.

Layout:
    functions/  column expressions (null markers, strict number parsing, text keys)
    operators/  DataFrame -> DataFrame building blocks (cleaning, ranking, graphs, versions)
    sources/    reading and writing: staged tables, landed files, Parquet datasets, JDBC
    plans/      the catalogue jobs themselves, each a composition of operators
    streaming/  Structured Streaming jobs over arriving snapshots and landed files
"""

__version__ = "0.1.0"
