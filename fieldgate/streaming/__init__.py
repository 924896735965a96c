"""Structured Streaming intake: topics and watched landing folders."""
