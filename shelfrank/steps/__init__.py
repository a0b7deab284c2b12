"""Named queries that expose individual job and lookup steps for debugging.

They call the same functions as the jobs and add no logic of their own.
"""
