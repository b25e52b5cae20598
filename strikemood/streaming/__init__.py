"""Structured Streaming jobs and merge logic for incrementally updating tables as new files arrive."""
