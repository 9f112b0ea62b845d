"""Tables that ingest new batches without a full reload. All updates are idempotent."""
