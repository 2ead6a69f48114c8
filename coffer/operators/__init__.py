"""DataFrame-to-DataFrame operators over ledger and master tables."""
