"""operators of hackledger."""
