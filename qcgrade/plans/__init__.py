"""Query plans: compositions of operators over one set of source tables."""
