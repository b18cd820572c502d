"""Structured Streaming jobs: the two ingest hops and the stateful feed jobs."""
