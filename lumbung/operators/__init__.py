"""DataFrame -> DataFrame operators: cleaning, aggregation, statistics, features, models."""
