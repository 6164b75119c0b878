"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing, packing and search."""
