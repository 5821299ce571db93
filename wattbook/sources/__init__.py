"""Readers for object listings, report files, monthly files and loaded tables."""
