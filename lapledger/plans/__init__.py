"""DataFrame transformations for the racing analysis, shared by queries, jobs and streams."""
