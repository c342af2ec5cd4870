"""Streaming jobs that process all available files of a table and then return the persisted result.

Progress is checkpointed under ``out``, so rerunning a job with the same directory processes only new files.
Set ``every`` to a trigger interval, such as "30 seconds", to keep the job running and polling for new files.
No job uses a watermark, because late payments must still be counted and late duplicates dropped.
"""
