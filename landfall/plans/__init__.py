"""Load plans: the jobs that build the stored tables and keep them up to date."""
