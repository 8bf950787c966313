"""Structured Streaming forms of the pipelines: checkpointed, restartable, exactly-once sinks."""
