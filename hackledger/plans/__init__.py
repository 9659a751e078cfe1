"""plans of hackledger."""
