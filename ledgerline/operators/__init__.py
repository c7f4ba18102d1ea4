"""DataFrame-to-DataFrame operators: means, ranking, dedupe, change feeds, graphs, sketches."""
