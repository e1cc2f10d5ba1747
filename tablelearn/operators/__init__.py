"""DataFrame operators: dedup, quantiles, cleaning, fits, metrics, clustering, topics, merges."""
