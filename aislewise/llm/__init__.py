"""Operators that turn a corpus of documents or chats into training data for language models."""
