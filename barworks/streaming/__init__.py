"""Streaming jobs: the landing table read as a stream, upserted into bars, with live indicators."""
