"""Training-data preparation: search, formatting, scanning, deduplication and packing of text."""
