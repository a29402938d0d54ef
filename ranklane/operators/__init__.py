"""Lazy DataFrame -> DataFrame operators over the canonical event schema."""
