"""Operators that turn raw text, vectors and conversations into language-model training data."""
