"""Input readers and atomic output writers."""
