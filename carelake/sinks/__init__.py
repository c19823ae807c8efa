"""Writers for snapshots, appends and audit rows."""
