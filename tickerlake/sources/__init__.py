"""Readers of the landing area and readers/writers of the lake's tables."""
