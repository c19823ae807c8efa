"""The reports and jobs, one module per area."""
