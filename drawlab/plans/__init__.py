"""Composite jobs that read the input tables, run several operators and
publish their results as versioned tables in a workspace folder."""
