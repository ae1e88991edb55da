"""Data quality jobs that validate inputs, monitor exports and reconcile the three sources."""
