"""Daily pipeline stages, progress tracking and orchestration."""
