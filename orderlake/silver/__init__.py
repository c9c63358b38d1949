"""Silver layer: the latest version of each record, cleaned and deduplicated."""
