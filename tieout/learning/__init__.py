"""Jobs that learn from unlabeled or labeled mismatches."""
