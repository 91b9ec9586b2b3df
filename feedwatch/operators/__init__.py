"""DataFrame -> DataFrame operators of the feed check, grouped by concern."""
