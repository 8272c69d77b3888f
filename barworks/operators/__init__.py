"""DataFrame operators: merging deliveries, indicators, strategies, metrics, search and the model."""
