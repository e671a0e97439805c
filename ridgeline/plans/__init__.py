"""Business jobs.  Each module holds DataFrame functions (tables in, table
out) and ``run_*`` entry points that read the raw tables under a base folder."""
