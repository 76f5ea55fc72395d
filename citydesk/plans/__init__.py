"""Service-request models composed from the generic operators."""
