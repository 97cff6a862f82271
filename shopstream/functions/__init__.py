"""Column-level functions: decoding, encoding and value rules."""
