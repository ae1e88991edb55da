"""Models trained on the logs. Each trains only on rows before a cutoff date, and results are reproducible."""
