"""Operators that turn raw documents and conversations into model training data."""
