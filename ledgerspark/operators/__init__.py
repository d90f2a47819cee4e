"""DataFrame operators over the ledger, its reports and the serving tables."""
