"""Operators that turn raw web text into training data: extraction, cleaning, de-duplication, mixing and storage."""
