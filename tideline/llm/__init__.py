"""Operators that prepare a text corpus for language-model training, as DataFrame jobs."""
