"""Main text extraction for web pages.

``lines`` parses a page, ``evidence`` scores its markup, ``regions`` finds the text-dense regions, ``article``
assembles them into an article, and ``pages`` runs the extraction over a crawl.
"""
