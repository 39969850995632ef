"""Writers for files, containers, CSV exports and named, partitioned or versioned tables."""
