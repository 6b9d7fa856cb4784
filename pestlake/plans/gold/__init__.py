"""Plans that compute, publish and validate the gold summaries."""
