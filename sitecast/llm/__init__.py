"""Jobs that turn a raw text corpus into training data: scoring, de-duplication, redaction, mixing, encoding."""
