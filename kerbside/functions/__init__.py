"""Column expressions: geometry, map projections and lenient text parsing."""
