"""End-to-end jobs. Each reads a warehouse, runs operators and publishes all its changes in a single commit."""
