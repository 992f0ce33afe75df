"""Structured Streaming jobs. Each ``start_*`` function starts a query over a folder of arriving
Parquet files and returns the running ``StreamingQuery``; each ``read_*`` function reads the job's
result table. Progress and operator state live in the query's checkpoint folder, so a stopped
query resumes where it left off; sinks are idempotent per micro-batch, so a batch replayed after a
failure leaves the result unchanged."""
