"""DataFrame-to-DataFrame jobs: attributes, ledger, tariffs, accounts, addresses and checks."""
