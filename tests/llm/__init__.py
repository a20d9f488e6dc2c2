"""Tests for the corpus operators. All texts, chats, addresses and numbers are synthetic."""
