"""Price sweeps and price selection rules."""
