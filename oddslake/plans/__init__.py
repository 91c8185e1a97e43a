"""End-to-end jobs and the warehouse of stored tables they maintain."""
