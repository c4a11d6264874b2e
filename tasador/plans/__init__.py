"""Multi-stage jobs that chain operators, write tables and replay days."""
