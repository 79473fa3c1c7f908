"""Running streams: bounded replays, per-batch idempotent writers, draining
windows still open when a bounded input ends, and custom keyed state."""
