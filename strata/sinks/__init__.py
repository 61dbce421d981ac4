"""Writers: tables, CSV exports, clustered layouts and versioned commits."""
