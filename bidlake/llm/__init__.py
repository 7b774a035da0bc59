"""Operators that turn raw pages and documents into a corpus for training language models."""
