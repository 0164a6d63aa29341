"""Explicit schemas for both data sources. The library never infers a source's schema."""
