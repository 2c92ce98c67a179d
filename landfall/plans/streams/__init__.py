"""Entry points for running the streaming jobs on a data directory."""
