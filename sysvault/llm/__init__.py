"""Training-data preparation: deduplication, filtering, mixing, sharding and tokenising of document tables."""
