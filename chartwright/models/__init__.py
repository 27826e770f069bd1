"""Statistical models of tracks, songs and artists, fitted and applied with Spark."""
