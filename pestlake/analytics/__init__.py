"""Reports over silver, bronze and the source feed. They take and return DataFrames."""
