"""DataFrame operators: decoding, routing, batching, indexing and k-means."""
