"""Plans that extract from the source feed."""
