"""Training-data operators: near and line duplicates, toxicity, quality, personal data, mixing,
tokenising, packing, nearest neighbours and web archives. ``queries`` applies each to its table."""
