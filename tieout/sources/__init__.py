"""Reading tables, exporting differences and persisting results."""
