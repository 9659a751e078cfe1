"""sources of hackledger."""
