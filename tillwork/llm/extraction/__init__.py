"""Extract the main content of web pages using a conditional random field over their text blocks."""
