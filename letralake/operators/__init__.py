"""Row and table operators: cleaning, lookups, the literacy model, the star schema, quality checks."""
