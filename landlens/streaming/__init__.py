"""Incremental jobs: keep keyed tables current as new input files arrive."""
