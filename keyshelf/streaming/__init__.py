"""Structured Streaming versions of the export, upsert and import tools.

Progress lives in the stream's checkpoint folder, so a stopped stream resumes
where it left off; every sink step is idempotent for a repeated micro-batch.
"""
