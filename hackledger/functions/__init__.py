"""functions of hackledger."""
