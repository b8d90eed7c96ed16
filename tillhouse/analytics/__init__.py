"""Advanced analytics: distinct customers, approximate aggregates, entity resolution and models."""
