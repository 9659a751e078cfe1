"""streaming of hackledger."""
