"""Training corpus preparation: text filtering, deduplication, archiving and packing."""
