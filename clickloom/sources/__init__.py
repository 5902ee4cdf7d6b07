"""Raw source tables synced by the tracker, and loaders for their input files."""
