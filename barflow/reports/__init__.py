"""Read-only reports on raw vendor data, the archive, features, the market, the feed and logged predictions."""
