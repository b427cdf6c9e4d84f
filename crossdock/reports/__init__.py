"""Reports on planned volume and on the health of the sync jobs."""
