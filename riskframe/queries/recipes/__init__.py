"""Short example queries on the extracts, each demonstrating one technique.

They show the building blocks of the larger jobs in isolation, as starting points for new features.
"""
