"""Change-stream decoding, the micro-batch escalation mart and keyed pairing state."""
