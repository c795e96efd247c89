"""Structured Streaming jobs: landing award pages and screening the journal as files arrive."""
