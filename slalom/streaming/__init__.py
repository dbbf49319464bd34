"""Structured Streaming forms of the upload loop and the weekly-board loop.

Both read a landing folder as a file stream and apply each micro-batch with
``foreachBatch``: the batch operators run against the previous complete version
of the state tables and write new versions named by batch id.  A retried batch
overwrites its own version, and the stream checkpoint makes a restart resume
after the last committed batch, so no file is applied twice or lost.
"""
