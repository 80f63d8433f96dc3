"""Read-only reports over the archive, the ledger and the logs."""
