"""Column-level helpers: decoding, JSON fields, scores, prices, messages, time."""
