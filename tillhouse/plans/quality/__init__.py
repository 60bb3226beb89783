"""Table profiles and audits of data loss and remaining quality issues after cleaning."""
