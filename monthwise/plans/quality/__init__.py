"""Data quality reports for the feeds, hand-off files and stored tables."""
