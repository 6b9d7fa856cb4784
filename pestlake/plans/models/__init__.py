"""Plans that train models on the inspections. Tests assert properties of their results."""
