"""Jobs that run comparisons, report their status and persist the results."""
