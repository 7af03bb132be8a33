"""DataFrame-to-DataFrame building blocks of the account jobs."""
