"""Main-text extraction: ``blocks`` segments a web page and ``labeller`` classifies the blocks."""
