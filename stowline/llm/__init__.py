"""Training corpus preparation: extraction, filtering, deduplication, mixing and packing."""
