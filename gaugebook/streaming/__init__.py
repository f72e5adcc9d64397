"""Structured Streaming jobs. Each processes new files in a table and incrementally updates a stored result.

``output`` holds the result and the stream's checkpoint. A job processes all available data, stops and returns
the result, so it can be run by a scheduler: the next run with the same ``output`` resumes from the checkpoint.
If ``interval`` is set, the job keeps running instead.

Corrections can arrive years late, so these jobs set no watermark and never drop late data.
"""
