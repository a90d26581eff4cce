"""Batch jobs that persist their results. Each is safe to interrupt at any point and rerun.

Jobs write a new version instead of deleting or overwriting the files of an earlier run.
If an optional ``target`` is omitted, the job writes to a new folder under the shared folder.
"""
