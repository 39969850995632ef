"""Batch jobs that read and write storage: pull, upload, curate, publish and maintain."""
