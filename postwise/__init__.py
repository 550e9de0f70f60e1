"""Social-post analytics on Spark: landing JSON feeds to a star schema,
incremental history and bridges, engagement KPIs, reports and data-quality
checks, written with DataFrames, Spark SQL and Structured Streaming."""

__version__ = "0.1.0"
