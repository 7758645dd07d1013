"""Structured Streaming jobs.

Each job processes all available input files in bounded micro-batches, then stops and returns its
result table. Rerunning it on the same store resumes from its checkpoint. No job uses a watermark:
a newly listed scheme backfills years of prices, none of which may be dropped as late data.
"""
