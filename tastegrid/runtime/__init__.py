"""Runtime utilities used by all jobs: size limits, shared storage and intermediate tables."""
