"""DataFrame -> DataFrame transformations; each works on batch and, where stateless, streaming input."""
