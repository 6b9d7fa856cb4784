"""Plans that load and merge data into silver and track the resulting changes."""
