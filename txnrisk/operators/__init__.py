"""DataFrame -> DataFrame building blocks: cleaning, validation, joins,
aggregations, ordered windows, features, evaluation, drift and models."""
