"""Wide-column data: sparse cells grouped by row key, with bulk loads and cell-level upserts."""
