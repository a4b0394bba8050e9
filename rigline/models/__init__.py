"""Models trained with Spark on full tables, one per machine kind."""
