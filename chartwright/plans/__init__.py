"""Multi-step batch jobs. Each job that modifies a warehouse commits a single new version."""
