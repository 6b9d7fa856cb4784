"""Plans for data quality checks and audits."""
