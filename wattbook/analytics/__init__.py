"""Summary statistics and models for hourly prices."""
