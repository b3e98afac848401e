"""Readers: message topics (stored or live), point logs, registry documents, rules."""
