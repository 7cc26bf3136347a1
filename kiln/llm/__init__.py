"""Operators that prepare text, chat, page and vector corpora for model training."""
