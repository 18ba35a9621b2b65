"""Structured Streaming jobs.

Each job processes all available files, stops, and returns its stored output. Rerunning with the
same ``output_dir`` resumes from the checkpoint, after either a clean shutdown or a failure.
"""
