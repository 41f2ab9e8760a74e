"""Input readers and storage for the output tables."""
