"""Jobs that produce a full database: the intake run, and relational export and import."""
