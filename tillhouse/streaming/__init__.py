"""Streaming jobs that update tables as delivery files arrive.

Sales arrive up to 200 days late and none may be dropped, so no watermarks are used. Each job
checkpoints under its target directory and resumes on restart without losing or duplicating rows.
"""
