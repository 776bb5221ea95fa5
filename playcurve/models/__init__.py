"""Statistical models of player counts, fitted with MLlib."""
