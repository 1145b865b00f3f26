"""Writers: per-batch idempotent folders, published snapshots, archives and JDBC tables."""
