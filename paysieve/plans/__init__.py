"""Multi-job workflows: the end-to-end pipeline and simulations of operational procedures."""
