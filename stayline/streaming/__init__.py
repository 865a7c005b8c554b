"""Structured Streaming versions of the batch jobs. They reuse the batch logic, so both produce the same rows."""
