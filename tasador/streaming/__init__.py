"""Structured Streaming jobs: clean listings as exports arrive, emit each
listing link once, and keep the bot's subscriber table from chat updates.

Each job reads files as a stream with a fixed schema and processes every
micro-batch in ``foreachBatch``. Results go to a change log: one folder per
micro-batch id, written in overwrite mode, so a batch retried after a crash
rewrites the same folder instead of adding rows. Readers resolve the log by
key (smallest ingest order, or latest update id), which makes the tables
independent of how the stream was split into batches.
"""
