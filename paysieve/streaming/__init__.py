"""Structured Streaming jobs.

Each job has a `start` method that starts or resumes it, given a stream and a schedule. Spark calls
`handle` with each micro-batch and its epoch ID. It is idempotent, so retries after a failure are safe.
If a job maintains its own table, `read()` returns it, even while the job is running.
"""
