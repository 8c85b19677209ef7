"""A Spark warehouse for exchange transactions: USD values, KYC history, marts and data tests."""
