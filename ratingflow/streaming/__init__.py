"""Structured Streaming jobs for rating events and scoring requests.

By default, a job processes all available files, stops and returns its output table. When restarted
with the same output folder, it resumes from its checkpoint.
"""
