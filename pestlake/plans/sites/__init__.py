"""Plans for site-level, proximity and geospatial analysis."""
