"""Training-data operators: sharding, tokens, mixing, scoring, de-duplication, chat packing."""
