"""Jobs fed by Structured Streaming: landing, current-state upserts and histories."""
