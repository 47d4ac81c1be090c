"""Extract the main text of web pages with a tree-structured conditional random field over their elements."""
