"""Writers for JDBC targets and files."""
