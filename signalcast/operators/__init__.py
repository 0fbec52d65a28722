"""DataFrame-to-DataFrame operators: ordered series, features, splits, statistics and models."""
