"""Credential leak detection: ``rules`` defines credential parts, ``linking`` links them, ``scan`` scans a corpus."""
