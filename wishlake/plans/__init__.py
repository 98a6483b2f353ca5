"""Jobs that read from and publish to data lake tables."""
