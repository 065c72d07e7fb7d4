"""DataFrame-to-DataFrame operators for tables and stream micro-batches."""
