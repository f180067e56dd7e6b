"""Structured Streaming jobs that process all available data and then stop.

Rerunning a job resumes from its checkpoint. No watermarks are set, because late data must never
be dropped, so results don't depend on arrival order, batch boundaries or restarts.
"""
