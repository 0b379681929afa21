"""Multi-step jobs that keep the data lake and the warehouse up to date."""
