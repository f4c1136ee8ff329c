"""Named jobs over the sample company database. Each public job is a function of (spark, root)."""
