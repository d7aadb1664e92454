"""Reports over the stored snapshots."""
