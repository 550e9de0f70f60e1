"""Job plans: the model graph, incremental loads, the full build and named jobs."""
