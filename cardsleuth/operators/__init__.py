"""DataFrame -> DataFrame operators for cleaning, profiling, summaries, graph, search and model."""
