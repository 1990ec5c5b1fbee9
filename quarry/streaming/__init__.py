"""Incremental jobs on Structured Streaming.

Files landing in a folder are the stream.  Every query keeps its progress in
a checkpoint under the shared work folder, so a stopped or failed run resumes
where it left off and no file is processed twice.  Sinks are idempotent per
micro-batch: a batch replayed after a failure overwrites its own output
instead of adding it again.
"""
