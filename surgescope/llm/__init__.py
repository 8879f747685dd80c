"""Operators that prepare documents and web pages for training language models."""
