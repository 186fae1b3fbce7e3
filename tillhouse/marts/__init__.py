"""The Gold layer: tables materialized from Silver, in full or incrementally by changed day."""
