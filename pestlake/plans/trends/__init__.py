"""Plans for trend and timeliness analytics."""
