"""Structured Streaming jobs: arriving landing files, running quality metrics, a reject feed,
and a continuous Core merge. Each keeps its progress in a checkpoint folder, so a restart
resumes where the last committed micro-batch ended."""
