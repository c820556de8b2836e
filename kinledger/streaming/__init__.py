"""Structured Streaming queries for the feed's producer, consumers and monitors."""
