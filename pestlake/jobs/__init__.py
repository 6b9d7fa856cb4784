"""Jobs that modify stored state. Each is safe to rerun after an interruption at any point."""
