"""General DataFrame operators: validation, deduplication, spatial joins, sequences, graphs and sketches."""
