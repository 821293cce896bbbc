"""DataFrame operators: streets, traffic counts, land use, spatial joins, requests, model."""
