"""Landing feeds and stored tables."""
