"""Jobs that modify the stored tables: individual steps, full pipeline runs and maintenance."""
