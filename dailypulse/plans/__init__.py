"""Reports built from the operators: content, text and charts, the stored daily jobs and backfills."""
