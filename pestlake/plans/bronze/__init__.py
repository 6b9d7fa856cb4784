"""Plans that read, validate and maintain bronze files."""
